from decimal import Decimal

from pyspark.sql import functions as F

from shelfspark.functions.brands import BrandCanon
from shelfspark.functions.numeric import round_half_even_2
from shelfspark.functions.text import legacy_width_inches, planogram_key, product_brand_text, width_inches


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def _map(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_width_accepts_numbers_with_optional_inch_unit(spark):
    values = ["3.5 in", "12", "125", ".75", "4.250 inches", " 3.25 in ", '3.5"', "2 IN.", "3 1/2", "3,5", "N/A", "", None, "3.", "1e3"]
    got = _map(_one_col(spark, values), width_inches("v"))
    assert got == [3.5, 12.0, 125.0, 0.75, 4.25, 3.25, 3.5, 2.0, None, None, None, None, None, None, None]


def test_legacy_width_rule(spark):
    values = ["3.5 in", "12.00 in", "4.250 inches", "125", "12", ".75", "3 1/2", "3,5", None]
    got = _map(_one_col(spark, values), legacy_width_inches("v"))
    assert got == [3.5, 12.0, 4.25, 125.0, None, None, None, None, None]


def test_planogram_key_uses_the_file_name_only(spark):
    values = [
        "/a/v1.2/x-17.pdf",
        "x-v2.1-17.pdf",
        "x-17-rev.pdf",
        "x-0017.pdf",
        "/landing/pog/2021/NB-4FT-EXP-34-1755276.pdf",
        "no_hyphen.pdf",
        "x-1234567890123456789.pdf",
    ]
    got = _map(_one_col(spark, values), planogram_key("v"))
    assert got == [17, None, None, 17, 1755276, None, None]


def test_product_brand_second_field(spark):
    values = ["NUT SPREADS - Hill Crest", "A - B - C", "A-B", None]
    got = _map(_one_col(spark, values), product_brand_text("v"))
    assert got == ["Hill Crest", "B", None, None]


def test_canonical_brand_ignores_case_and_spaces_and_applies_aliases_once(spark):
    aliases = spark.createDataFrame([("PVL", "PRIVATELABEL"), ("BJ", "BIGJAR"), ("BIGJAR", "OTHER")], "alias string, brand string")
    canon = BrandCanon(aliases)
    values = ["Hill  Crest", "hillcrest ", "HILLCREST", "pvl", "Big Jar", "BJ", "Belle Crème", None]
    got = _map(canon.apply(_one_col(spark, values), "v", "b"), "b")
    assert got == ["HILLCREST", "HILLCREST", "HILLCREST", "PRIVATELABEL", "OTHER", "BIGJAR", "BELLECRÈME", None]


def test_canonical_brand_keeps_rows_when_aliases_repeat(spark):
    aliases = spark.createDataFrame([("PVL", "PRIVATELABEL"), ("PVL", "PRIVATELABEL"), ("PVL", "ZED"), (None, "X")], "alias string, brand string")
    df = _one_col(spark, ["pvl", "Oak Mill", None]).withColumn("alias", F.lit("kept"))
    got = BrandCanon(aliases).apply(df, "v", "v").orderBy("i").collect()
    assert [(r["v"], r["alias"]) for r in got] == [("PRIVATELABEL", "kept"), ("OAKMILL", "kept"), (None, "kept")]


def test_round_half_even_on_cents(spark):
    values = [0.125, 1.005, 1.015, 2.665, 2.675, -0.001]
    got = _map(_one_col(spark, values, "double"), round_half_even_2("v"))
    assert got == [0.12, 1.0, 1.01, 2.66, 2.68, 0.0]
    assert str(got[-1]) == "0.0"


def test_decimal_sales_sum_exactly(spark):
    df = spark.createDataFrame([(1, Decimal("0.10")), (1, Decimal("0.20"))], "s long, v decimal(18,2)")
    assert df.groupBy("s").agg(F.sum("v")).first()[1] == Decimal("0.30")
