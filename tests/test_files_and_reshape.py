import os

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from shelfspark import queries as q
from shelfspark.operators.reshape import pivot_brands, select_matching
from shelfspark.sources.files import scan_files
from shelfspark.sources.planograms import page_rows

WORD_FIELDS = StructType(
    [
        StructField("page", IntegerType()),
        StructField("x0", DoubleType()),
        StructField("x1", DoubleType()),
        StructField("y", DoubleType()),
        StructField("text", StringType()),
    ]
)


def _toy_decoder(content: bytes):
    # a made-up text format for the test: one word box per line, "page x0 x1 y text"
    for line in content.decode("utf-8").splitlines():
        page, x0, x1, y, text = line.split(" ", 4)
        yield int(page), float(x0), float(x1), float(y), text


def test_scan_files_decodes_every_matching_file(spark, scratch):
    os.makedirs(os.path.join(scratch, "v1.2"))
    with open(os.path.join(scratch, "v1.2", "a-17.pdf"), "w") as fh:
        fh.write("1 10 20 5.0 Pos\n1 70 80 5.2 UPC#\n1 10 20 16.6 1\n")
    with open(os.path.join(scratch, "b-18.pdf"), "w") as fh:
        fh.write("1 10 20 5.0 Pos\n")
    with open(os.path.join(scratch, "notes.txt"), "w") as fh:
        fh.write("not a planogram\n")
    words = scan_files(spark, scratch, "*.pdf", _toy_decoder, WORD_FIELDS)
    assert words.count() == 4
    assert {os.path.basename(r["file"]) for r in words.select("file").distinct().collect()} == {"a-17.pdf", "b-18.pdf"}
    rows = page_rows(words).where(F.col("file").endswith("a-17.pdf")).orderBy("row_no").collect()
    assert rows[0]["cells"][:2] == ["Pos", "UPC#"]
    assert rows[1]["row_no"] == 1


def test_columns_of_the_wide_table_are_picked_by_pattern(spark, small):
    a = q.analysis(spark, small)
    long = a.brand_metrics
    keys = ["store_id", "dbkey", "geography", "price_zone", "state", "pog"]
    wide = pivot_brands(long, keys, a.brands)
    assert wide.count() == long.select("store_id", "dbkey").distinct().count()
    picked = select_matching(wide, include="Index", exclude="TOTAL", keep=keys)
    assert all(c in keys or c.endswith(" Index") for c in picked.columns)
    assert len(picked.columns) == len(keys) + len(a.brands)
