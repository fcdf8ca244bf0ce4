"""Planogram word boxes and sales sheet rows built by the tests, dirty rows included."""

from decimal import Decimal

import pyarrow as pa

from shelfspark.functions.brands import BrandCanon
from shelfspark.sources.layouts import PlanogramLayout
from shelfspark.sources.planograms import _packed, _rebuild, _unpacked, listing_lines, page_rows
from shelfspark.sources.tables import RawInputs
from shelfspark.sources.workbooks import SalesWorkbooks, store_attributes_from, store_sales_from

HEADER = ["Pos", "UPC#", "Item", "Size", "Fac...", "Long Description", "Shelf", "Notch", "Width", "Height", "Depth", "Cap", "Merch"]
LEFT_EDGES = [10.0] + [s + 2.0 for s in PlanogramLayout().column_cuts]


def _line(file, page, y, cells):
    words = []
    for col, cell in enumerate(cells):
        x = LEFT_EDGES[col]
        for w in cell.split():
            words.append((file, page, x, x + 5.0, y + 0.3 * (col % 2), w))
            x += 6.0
    return words


def _listing(n, upc, facings):
    return [str(n), upc, "I" + str(n), "16OZ", facings, f"ITEM {n} SPREAD", "1", "2", "3.5", "7", "2", "1", "R"]


def _words(spark, lines):
    return spark.createDataFrame(lines, "file string, page int, x0 double, x1 double, y double, text string")


def test_rows_and_cells(spark):
    lines = _line("/d/a-17.pdf", 1, 20.0, ["Planogram:", "", "", "", "", "", "", "", "", "", "", "", ""])
    lines += _line("/d/a-17.pdf", 1, 31.6, HEADER)
    rows = page_rows(_words(spark, lines)).orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == [0, 1]
    assert rows[0]["cells"] == ["Planogram:"] + [""] * 12
    assert rows[1]["cells"] == HEADER


def test_listing_lines_drop_blanks_repeats_and_headers(spark):
    f = "/v1.2/x-17.pdf"
    lines = _line(f, 1, 10.0, HEADER)
    lines += _line(f, 1, 21.6, _listing(1, "011", "2"))
    lines += _line(f, 1, 33.2, _listing(1, "011", "2"))  # printed twice
    blank = _listing(2, "022", "1")
    blank[3] = ""  # one empty unused cell drops the line
    lines += _line(f, 1, 44.8, blank)
    lines += _line(f, 2, 10.0, HEADER)  # header repeated on the next page
    lines += _line(f, 2, 21.6, _listing(3, "033", "N/A"))
    lines += _line("/d/no-key-v2.pdf", 1, 10.0, HEADER)
    got = listing_lines(_words(spark, lines)).orderBy("page", "row_no").collect()
    assert [(r["dbkey"], r["page"], r["row_no"], r["upc"], r["facings"]) for r in got] == [
        (17, 1, 1, "011", 2.0),
        (17, 2, 1, "033", None),
    ]
    assert got[0]["description"] == "ITEM 1 SPREAD"


def _sheet_rows(spark, rows):
    return spark.createDataFrame(rows, "file string, sheet string, sheet_no int, row_no int, cells array<string>")


def _titled(file, sheet, no, header, body):
    rows = [(file, sheet, no, i, ["title"]) for i in range(8)]
    rows.append((file, sheet, no, 8, header))
    rows += [(file, sheet, no, 9 + i, cells) for i, cells in enumerate(body)]
    return rows


def test_multi_sheet_workbooks_keep_only_complete_stores(spark):
    f = "/s/div.xlsx"
    head = ["Geography", "Store Number", "Price Zone", "Dollar Sales", "Units"]
    rows = _titled(f, "Hill Crest", 0, head, [["G", "1", "Z", "10.50", "1"], ["G", "2", "Z", "5", "1"], ["G", "1", "Z", "10.50", "1"]])
    rows += _titled(f, "Brand Index", 1, head, [["G", "1", "Z", "999", "1"]])
    rows += _titled(f, "PVL", 2, head, [["G", "1", "Z", "0.00", "1"], ["G", "2", "Z", "", "1"]])
    rows += _titled(f, "Total Category", 3, head, [["G", "1", "Z", "11", "2"], ["G", "2", "Z", "5", "1"], ["G", "3", "", "1", "1"]])
    aliases = spark.createDataFrame([("PVL", "PRIVATELABEL")], "alias string, brand string")
    books = SalesWorkbooks(_sheet_rows(spark, rows), BrandCanon(aliases))
    routing = {r["sheet"]: (r["role"], r["brand"], r["header_row"]) for r in books.routing().collect()}
    assert routing == {
        "Hill Crest": ("brand", "HILLCREST", 8),
        "Brand Index": ("index", None, 8),
        "PVL": ("brand", "PRIVATELABEL", 8),
        "Total Category": ("total", None, 8),
    }
    kept = books.kept_rows()
    sales = {(r["store_id"], r["brand"]): r["sales"] for r in store_sales_from(kept).collect()}
    assert sales == {(1, "HILLCREST"): Decimal("10.50"), (1, "PRIVATELABEL"): Decimal("0.00")}
    complete = {r["store_id"]: r["complete"] for r in books.store_completeness().collect()}
    assert complete == {1: True, 2: False, 3: False}
    assert [tuple(r) for r in store_attributes_from(kept).collect()] == [(1, "G", "Z")]


def test_long_workbooks_keep_stores_with_gaps(spark):
    f = "/s/long.xlsx"
    head = ["Geography", "Store Number", "Price Zone", "Product", "Dollar Sales", "Units"]
    body = [
        ["G", "7", "Z", "NUT - Hill Crest", "1.25", "1"],
        ["G", "7", "Z", "NUT - Hill Crest", "1.25", "1"],
        ["G", "7", "Z", "NUT - Oak Mill", "2", "1"],
        ["G", "8", "Z", "NUT - Oak Mill", "3", ""],
        ["G", "9", "Z", "NUT", "3", "1"],
    ]
    rows = [(f, "Rank", 0, 0, head)] + [(f, "Rank", 0, i + 1, c) for i, c in enumerate(body)]
    aliases = spark.createDataFrame([("PVL", "PRIVATELABEL")], "alias string, brand string")
    books = SalesWorkbooks(_sheet_rows(spark, rows), BrandCanon(aliases))
    sales = {(r["store_id"], r["brand"]): r["sales"] for r in store_sales_from(books.kept_rows()).collect()}
    assert sales == {(7, "HILLCREST"): Decimal("1.25"), (7, "OAKMILL"): Decimal("2.00")}
    brands = {r["product"]: r["brand"] for r in books.product_brands().collect()}
    assert brands == {"NUT - Hill Crest": "HILLCREST", "NUT - Oak Mill": "OAKMILL", "NUT": None}


def test_page_rows_do_not_depend_on_batches_and_need_no_window(spark, small, capsys):
    words = spark.read.parquet(f"{small}/pog_words.parquet").limit(3000)
    whole = sorted(page_rows(words).collect())
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert sorted(page_rows(words).collect()) == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    page_rows(words).explain()
    assert "Window" not in capsys.readouterr().out


def test_pages_whose_hashes_are_equal_stay_apart():
    words = [("/a-1.pdf", 1, 10.0, 5.0, "b"), ("/a-2.pdf", 1, 10.0, 5.0, "c"), ("/a-1.pdf", 1, 10.0, 5.0, "a"), ("/a-1.pdf", 2, 10.0, float("nan"), "d")]
    table = pa.table({**dict(zip(("file", "page", "x0", "y", "text"), map(list, zip(*words)))), "key": [7] * 4})
    rows = _rebuild(table, PlanogramLayout()).to_pylist()
    assert sorted((r["file"], r["page"], r["row_no"], r["cells"][0]) for r in rows) == [("/a-1.pdf", 1, 0, "a b"), ("/a-1.pdf", 2, 0, "d"), ("/a-2.pdf", 1, 0, "c")]


def test_words_of_a_page_travel_as_one_row():
    words = [("/a-1.pdf", 1, 1.0, 5.0, "a", 9), ("/a-2.pdf", 1, None, 5.0, "b", 7), ("/a-1.pdf", 1, 2.0, 6.0, None, 9), (None, 1, 3.0, 7.0, "c", 7)]
    names = ["file", "page", "x0", "y", "text", "key"]
    pages = list(_packed([pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*words)], names)]))
    assert sorted((r["file"] or "", r["text"]) for r in pages[0].to_pylist()) == [("", ["c"]), ("/a-1.pdf", ["a", None]), ("/a-2.pdf", ["b"])]
    assert sorted(map(str, _unpacked(pages).to_pylist())) == sorted(str(dict(zip(names, w))) for w in words)


def test_sales_rows_are_read_once_for_stores_and_sales(spark, small, capsys):
    tables = RawInputs(spark, small)
    rows = tables.sales_sheets.where("sheet_no > -7")  # no other query keeps these in memory
    SalesWorkbooks(rows, BrandCanon(tables.brand_aliases)).kept_rows().explain()
    plan = capsys.readouterr().out
    assert plan.count("max(row_no") == 2  # repeats are dropped once, in two steps
