"""A worked example of five stores on one planogram that separates the three freed-space rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfspark.config import ShelfConfig
from shelfspark.operators import metrics, recommend, space
from shelfspark.operators.sales import store_sales_share

BRANDS = ["ALPHA", "BRAVO", "CEDAR", "DELTA"]
SHELF = {"ALPHA": 20.0, "BRAVO": 20.0, "CEDAR": 40.0, "DELTA": 20.0}
SALES = {
    1: [400, 100, 300, 200],
    2: [300, 200, 400, 100],
    3: [100, 200, 600, 100],
    4: [200, 200, 400, 200],
    5: [240, 280, 320, 160],
}
CFG = ShelfConfig(priority_brand="ALPHA", protected_brands=("BRAVO",))


@pytest.fixture(scope="module")
def frame(spark):
    linear = spark.createDataFrame([(10, b, s) for b, s in SHELF.items()], "dbkey long, brand string, linear_space double")
    shelf = space.brand_space(linear)
    sales = spark.createDataFrame(
        [(s, b, Decimal(v)) for s, vals in SALES.items() for b, v in zip(BRANDS, vals)],
        "store_id long, brand string, sales decimal(18,2)",
    )
    shares = store_sales_share(sales)
    rows = spark.createDataFrame([(s, 10, "ST", "P10") for s in SALES], "store_id long, dbkey long, state string, pog string")
    attrs = spark.createDataFrame([(s, "GEO", "PZ") for s in SALES], "store_id long, geography string, price_zone string")
    return metrics.store_row_frame(rows, shares, shelf, attrs, metrics.brand_table(shares, shelf))


def _recs(frame, mode):
    cfg = CFG.with_mode(mode)
    recs = recommend.recommendation_frame(recommend.reallocation_frame(frame, cfg), cfg)
    return {r["store_id"]: r for r in recommend.store_recommendation(recs).collect()}


def test_cohorts_and_recommended_brands(frame):
    recs = _recs(frame, "cohort")
    assert {s: r["cohort"] for s, r in recs.items()} == {1: "priority", 2: "priority", 3: "fallback", 4: "fallback", 5: "priority"}
    assert {s: r["recommended_brand"] for s, r in recs.items()} == {1: "ALPHA", 2: "ALPHA", 3: "CEDAR", 4: "ALPHA", 5: "ALPHA"}
    assert {s: r["dollars_per_inch"] for s, r in recs.items()} == {1: 20.0, 2: 15.0, 3: 15.0, 4: 10.0, 5: 12.0}


@pytest.mark.parametrize(
    "mode, inches, dollars",
    [
        ("cohort", [60, 60, 20, 20, 60], [1200, 900, 300, 200, 720]),
        ("donor", [40, 20, 20, 0, 60], [800, 300, 300, 0, 720]),
        ("share_gap", [10, 10, 10, 0, 12], [200, 150, 150, 0, 144]),
    ],
)
def test_freed_space_rules(frame, mode, inches, dollars):
    recs = _recs(frame, mode)
    assert [round(recs[s]["space_allocation"], 9) for s in range(1, 6)] == inches
    assert [recs[s]["dollar_opportunity"] for s in range(1, 6)] == dollars


def test_rule_totals_are_ordered(frame):
    totals = {m: sum(r["space_allocation"] for r in _recs(frame, m).values()) for m in ("cohort", "donor", "share_gap")}
    assert totals["share_gap"] <= totals["donor"] <= totals["cohort"]


def test_donors_are_per_cohort(frame):
    cfg = CFG.with_mode("cohort")
    donors = recommend.cohort_donors(recommend.with_cohort(frame, cfg), cfg).collect()
    assert {r["cohort"]: r["cohort_donors"] for r in donors} == {"priority": ["CEDAR", "DELTA"], "fallback": ["DELTA"]}


def test_top_brand_ties_go_to_the_first_brand(frame):
    top = {r["store_id"]: r["top_brand"] for r in recommend.top_index_brand(frame, CFG).collect()}
    assert top[4] == "ALPHA"
    assert top[3] == "CEDAR"


def test_missing_priority_index_means_no_cohort(spark):
    linear = spark.createDataFrame([(10, "ALPHA", 0.0), (10, "BRAVO", 10.0)], "dbkey long, brand string, linear_space double")
    sales = spark.createDataFrame([(1, "BRAVO", Decimal(5))], "store_id long, brand string, sales decimal(18,2)")
    rows = spark.createDataFrame([(1, 10, "ST", "P")], "store_id long, dbkey long, state string, pog string")
    attrs = spark.createDataFrame([(1, "G", "Z")], "store_id long, geography string, price_zone string")
    shares, shelf = store_sales_share(sales), space.brand_space(linear)
    frame = metrics.store_row_frame(rows, shares, shelf, attrs, metrics.brand_table(shares, shelf))
    realloc = recommend.reallocation_frame(frame, CFG)
    assert realloc.first()["cohort"] is None
    assert recommend.recommendation_frame(realloc, CFG).count() == 0
    items = {r["brand"]: r for r in metrics.brand_metrics(frame).collect()}
    assert items["ALPHA"]["brand_index"] is None and items["ALPHA"]["dollars_per_inch"] is None


def test_thresholds_compare_rounded_indexes(spark):
    # 204 of 1000 dollars on 17 of 100 inches computes to 119.99999999999997 unrounded
    linear = spark.createDataFrame([(10, "ALPHA", 17.0), (10, "BRAVO", 35.0), (10, "CEDAR", 48.0)], "dbkey long, brand string, linear_space double")
    sales = spark.createDataFrame(
        [(1, "ALPHA", Decimal(204)), (1, "BRAVO", Decimal(280)), (1, "CEDAR", Decimal(516))], "store_id long, brand string, sales decimal(18,2)"
    )
    rows = spark.createDataFrame([(1, 10, "ST", "P")], "store_id long, dbkey long, state string, pog string")
    attrs = spark.createDataFrame([(1, "G", "Z")], "store_id long, geography string, price_zone string")
    cfg = ShelfConfig(priority_brand="ALPHA", protected_brands=())
    shares, shelf = store_sales_share(sales), space.brand_space(linear)
    frame = metrics.store_row_frame(rows, shares, shelf, attrs, metrics.brand_table(shares, shelf))
    realloc = recommend.reallocation_frame(frame, cfg).first()
    assert realloc["cohort"] == "priority"
    assert {a["brand"]: a["is_donor"] for a in realloc["alloc"]}["BRAVO"] is True


def test_thousands_of_brands(spark):
    name = F.format_string("B%05d", "id")
    linear = spark.range(0, 2000).select(F.lit(10).cast("long").alias("dbkey"), name.alias("brand"), F.lit(2.0).alias("linear_space"))
    sales = spark.range(1000, 3000).select(F.lit(1).cast("long").alias("store_id"), name.alias("brand"), F.lit(5).cast("decimal(18,2)").alias("sales"))
    rows = spark.createDataFrame([(1, 10, "ST", "P")], "store_id long, dbkey long, state string, pog string")
    attrs = spark.createDataFrame([(1, "G", "Z")], "store_id long, geography string, price_zone string")
    shares, shelf = store_sales_share(sales), space.brand_space(linear)
    frame = metrics.store_row_frame(rows, shares, shelf, attrs, metrics.brand_table(shares, shelf))
    got = [(r["brand"], r["sales"], r["space"], r["dollars_per_inch"]) for r in metrics.brand_metrics(frame).collect()]
    five = Decimal("5.00")
    assert got == [(f"B{i:05d}", five if i >= 1000 else None, 2.0 if i < 2000 else None, 2.5 if 1000 <= i < 2000 else None) for i in range(3000)]
    cfg = ShelfConfig(priority_brand="B01500")
    rec = recommend.recommendation_frame(recommend.reallocation_frame(frame, cfg), cfg).first()
    assert (rec["cohort"], rec["recommended_brand"], rec["dollars_per_inch"]) == ("fallback", "B01000", 2.5)
