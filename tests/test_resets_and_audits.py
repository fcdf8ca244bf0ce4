"""Shelf resets, planogram versions and input audits: worked examples, laws, and the SQL statements of their results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfspark import queries as q
from shelfspark.operators import audits, reset_statements, resets, versions
from shelfspark.operators.reshape import WIDE_MEASURES, pivot_brands, wide_to_long, widen_brands
from shelfspark.operators.running import running_totals
from tests.frames import assert_same_rows, normalised

PAIRS = {
    "store_space_moves": reset_statements.SPACE_MOVES_SQL,
    "shelf_reset_plan": reset_statements.SHELF_RESET_SQL,
    "reset_priority_list": reset_statements.RESET_PRIORITY_SQL,
    "best_planogram_version": reset_statements.BEST_VERSION_SQL,
    "space_elasticity": reset_statements.SPACE_ELASTICITY_SQL,
    "item_store_coverage": reset_statements.ITEM_COVERAGE_SQL,
    "printed_width_audit": reset_statements.PRINTED_WIDTH_SQL,
    "workbook_total_check": reset_statements.WORKBOOK_TOTAL_SQL,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_statement(spark, small, odd, name):
    for folder in (small, odd):
        assert_same_rows(getattr(q, name)(spark, folder), folder, PAIRS[name])


RECS = """store_id long, dbkey long, pog string, recommended_brand string, space_allocation double,
items array<struct<brand: string, space: double, sales_share: double, brand_index: double>>, alloc array<struct<brand: string, freed_space: double>>"""


def test_worked_reset_keeps_the_shelf_length(spark):
    items = [("A", 50.0, 0.3, 60.0), ("B", 30.0, 0.4, 400 / 3), ("C", 20.0, None, None), ("D", None, 0.3, None)]
    recs = spark.createDataFrame([(1, 7, "P", "B", 50.0, items, [("A", 50.0), ("B", None), ("C", None), ("D", None)])], RECS)
    got = {r.brand: (r.space_before, r.space_after, r.index_after and round(r.index_after, 6)) for r in resets.reset_shelves(recs).collect()}
    assert got == {"A": (50, 0, None), "B": (30, 80, 50), "C": (20, 20, None), "D": (0, 0, None)}


def test_moves_leave_the_recommended_brand_out(spark):
    recs = spark.createDataFrame([(1, 7, "P", "B", 60.0, [], [("A", 40.0), ("B", 20.0), ("C", 0.0), ("D", None)])], RECS)
    assert [tuple(r) for r in resets.space_moves(recs).collect()] == [(1, 7, "P", "A", "B", 40.0)]


def test_resets_of_real_stores_keep_every_shelf_length(spark, small):
    totals = q.shelf_reset_plan(spark, small).groupBy("store_id", "dbkey").agg(F.sum("space_before").alias("a"), F.sum("space_after").alias("b"))
    assert totals.count() > 0 and totals.where(F.abs(F.col("a") - F.col("b")) > 1e-6).count() == 0


def test_priorities_of_one_large_geography_are_spread(spark):
    rows = [(i, 1, None if i % 50 == 0 else "East" if i % 10 else "West", "A", float(i * 37 % 1000)) for i in range(3000)]
    recs = spark.createDataFrame(rows, "store_id long, dbkey long, geography string, recommended_brand string, dollar_opportunity double")
    expected = []
    for geography in {r[2] for r in rows}:
        own = sorted((r for r in rows if r[2] == geography and r[4] > 0), key=lambda r: (-r[4], r[0]))
        total, running = sum(r[4] for r in own), 0.0
        for n, r in enumerate(own, 1):
            running += r[4]
            expected.append((*r, n, running, running / total))
    assert normalised(resets.reset_priorities(recs).collect()) == normalised(expected)
    ranged = running_totals(recs, "geography", [F.asc("store_id")], "dollar_opportunity")
    assert ranged.where("geography = 'East'").agg(F.max("position")).first()[0] == sum(r[2] == "East" for r in rows)


@pytest.mark.parametrize("pack", [1024, 3])
def test_best_version_example_and_ties(spark, monkeypatch, pack):
    monkeypatch.setattr(versions, "PACK", pack)
    item = lambda b, s: (b, s)
    mix = [item("A", 0.5), item("B", 0.3), item("C", 0.2)]
    frame = spark.createDataFrame([(s, 10 + s % 2, "P", mix) for s in range(9)] + [(9, 30, "Q", mix)], "store_id long, dbkey long, pog string, items array<struct<brand: string, sales_share: double>>")
    shelves = {10: (0.2, 0.3, 0.5), 11: (0.2, 0.3, 0.5), 12: (0.5, 0.2, 0.3), 13: (0.5, 0.2, 0.3), 30: (0.2, 0.3, 0.5)}
    space = spark.createDataFrame([(k, b, v) for k, shares in shelves.items() for b, v in zip("ABC", shares)], "dbkey long, brand string, space_share double")
    assigned = spark.createDataFrame([(k, "Q" if k == 30 else "P") for k in (10, 11, 12, 12, 13, 30, 99)], "dbkey long, pog string")
    got = {r.store_id: (r.dbkey, round(r.current_misfit, 9), r.best_dbkey, round(r.best_misfit, 9)) for r in versions.best_versions(frame, assigned, space, F.array(*map(F.lit, "ABC"))).collect()}
    assert got == {s: (10 + s % 2, 0.3, 12, 0.1) for s in range(9)} | {9: (30, 0.3, 30, 0.3)}


def test_elasticity_example_in_any_unit(spark):
    rows = [("A", Decimal(10 * 2**i), 4.0**i) for i in range(3)] + [("B", Decimal(5), 2.0), ("B", Decimal(6), 2.0), ("C", Decimal(0), 1.0), ("D", Decimal(4), 1.0), ("D", Decimal(4), 3.0)]
    metrics = spark.createDataFrame(rows, "brand string, sales decimal(18,2), space double")
    for unit in (1.0, 2.54):
        got = {r.brand: (r.store_rows, r.elasticity, r.r_squared) for r in audits.space_elasticity(metrics.withColumn("space", F.col("space") * unit)).collect()}
        assert got["A"] == (3, pytest.approx(0.5), pytest.approx(1.0)) and got["B"] == (2, None, None)
        assert got["D"] == (2, pytest.approx(0.0), None) and set(got) == {"A", "B", "D"}


def test_item_coverage_example(spark):
    lines = spark.createDataFrame([("1", 7, 2.0), ("1", 8, 1.0), ("1", 8, 2.0), ("2", 9, None), (None, 7, 5.0)], "upc string, dbkey long, facings double")
    assigned = spark.createDataFrame([(1, 7, "x"), (1, 8, "x"), (2, 8, "x"), (2, 8, "y")], "store_id long, dbkey long, pog string")
    assert {tuple(r) for r in audits.item_store_coverage(lines, assigned).collect()} == {("1", 2, 2, 8.0), ("2", 1, 0, 0.0)}


def test_printed_width_example(spark):
    lines = spark.createDataFrame([("1", 3.5, 2.0), ("1", 3.5, 1.0), ("1", 4.0, 1.0), ("2", 5.0, None), ("2", 4.0, 1.0), ("3", None, 1.0)], "upc string, printed_width double, facings double")
    master = spark.createDataFrame([("1", None), ("1", 3.5), ("2", 6.0), ("2", 6.0), ("3", 1.0), (None, 1.0)], "upc string, width double")
    assert {tuple(r) for r in audits.printed_width_audit(lines, master).collect()} == {("1", None, 3.5, 3, 14.0), ("2", 6.0, 4.0, 2, -2.0)}


def test_workbook_total_example(spark):
    row = lambda role, sheet, sales: ("w", sheet, role, 3, 5, None if sales is None else Decimal(sales))
    body = spark.createDataFrame([row("total", "Total", "100"), row("brand", "A", "60"), row("brand", "B", "0"), row("brand", "C", None)], "file string, sheet string, role string, brand_sheets int, store_id long, sales decimal(18,2)")
    assert [tuple(r) for r in audits.workbook_total_check(body).collect()] == [("w", 5, Decimal(100), Decimal(60), Decimal(40), 1)]


def test_wide_table_reads_back(spark, small):
    a = q.analysis(spark, small)
    keys = ["store_id", "dbkey"]
    wide = widen_brands(a.frame, keys, a.brands)
    assert normalised(wide.collect()) == normalised(pivot_brands(a.brand_metrics, keys, a.brands).select(*[f"`{c}`" for c in wide.columns]).collect())
    cells = [F.struct(F.lit(suffix).alias("measure"), F.col(m).cast("double").alias("value")) for m, suffix in WIDE_MEASURES.items()]
    want = a.brand_metrics.select(*keys, "brand", F.inline(F.array(*cells)))
    assert normalised(wide_to_long(wide, keys).collect()) == normalised(want.collect())
    assert wide_to_long(wide.select(*keys), keys).count() == 0
