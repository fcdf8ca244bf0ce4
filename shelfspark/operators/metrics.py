"""Brand metrics: sales share against space share for every store row and brand.

A *store row* is one (store_id, dbkey): a store on two planograms has two.
The dense metrics table has one row per store row and brand, NULL where a
brand has no sales or no space there.

Plan shape: sales are grouped per store and space per planogram into small
brand-keyed maps (each bounded by the number of brands), joined to the store
rows on their keys, and the brand dimension is expanded last from the sorted
brand list, a one-row subquery. The dense grid is therefore produced
by a projection after the joins and never shuffled; store-level results
(cohort, top brand, totals) come from the same per-row arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.numeric import rounded_index

METRIC_COLUMNS = (
    "store_id",
    "dbkey",
    "brand",
    "geography",
    "price_zone",
    "state",
    "pog",
    "sales",
    "sales_share",
    "space",
    "space_share",
    "brand_index",
    "dollars_per_inch",
)
STORE_COLUMNS = ("store_id", "dbkey", "geography", "price_zone", "state", "pog")


def brand_table(shares: DataFrame, space: DataFrame) -> DataFrame:
    """One row with one column ``brands``: every brand with sales or space, in code-point order."""
    brands = shares.select("brand").union(space.select("brand")).where(F.col("brand").isNotNull()).distinct()
    return brands.agg(F.array_sort(F.collect_list("brand")).alias("brands"))


def store_row_frame(
    rows: DataFrame, shares: DataFrame, space: DataFrame, attributes: DataFrame, brands: DataFrame
) -> DataFrame:
    """One row per store row with sales and with space, holding ``items``:
    per brand, in brand order, a struct of (brand, sales, sales_share, space,
    space_share, brand_index, dollars_per_inch). ``brands`` is the one-row
    table of ``brand_table``.

    brand_index = 100 x sales_share / space_share and dollars_per_inch =
    sales / space, NULL when an operand is NULL or the divisor is 0, so
    a brand with no space is never over-indexed.
    """
    sales_map = (
        shares.where(F.col("brand").isNotNull())
        .groupBy("store_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("brand", F.struct("sales", "sales_share")))).alias("sales_map"))
    )
    space_map = (
        space.where(F.col("brand").isNotNull())
        .groupBy("dbkey")
        .agg(F.map_from_entries(F.collect_list(F.struct("brand", F.struct("space", "space_share")))).alias("space_map"))
    )

    def item(b: Column, _, found: Column) -> Column:
        sales, share = found["s"]["sales"], found["s"]["sales_share"]
        space_, space_share = found["p"]["space"], found["p"]["space_share"]
        return F.struct(
            b.alias("brand"),
            sales.alias("sales"),
            share.alias("sales_share"),
            space_.alias("space"),
            space_share.alias("space_share"),
            F.try_divide(F.lit(100.0) * share, space_share).alias("brand_index"),
            F.try_divide(sales.cast("double"), space_).alias("dollars_per_inch"),
        )

    joined = rows.join(sales_map, "store_id").join(attributes, "store_id", "left").join(space_map, "dbkey")
    # Maps are zipped by hashed keys, those of the first map first: all brands, in order.
    joined = joined.withColumn("every_brand", brands.select(F.map_from_arrays("brands", "brands")).scalar())
    found = F.map_zip_with("sales_map", "space_map", lambda b, s, p: F.struct(s.alias("s"), p.alias("p")))
    return joined.select(*STORE_COLUMNS, F.map_values(F.map_zip_with("every_brand", found, item)).alias("items"))


def explode_items(frame: DataFrame, *store_cols: str, items: str = "items") -> DataFrame:
    """One row per store row and item, store columns first."""
    return frame.select(*store_cols, F.inline(items))


def brand_metrics(frame: DataFrame) -> DataFrame:
    """The dense (store_id, dbkey, brand) metrics table."""
    return explode_items(frame, *STORE_COLUMNS).select(*METRIC_COLUMNS)


def store_totals(frame: DataFrame) -> DataFrame:
    """(store_id, dbkey, total_sales, total_space) over each store row's brands;
    NULLs skipped, 0 when all are NULL."""
    return frame.select(
        "store_id",
        "dbkey",
        F.aggregate(
            "items",
            F.lit(0).cast("decimal(28,2)"),
            lambda acc, x: (acc + F.coalesce(x["sales"], F.lit(0))).cast("decimal(28,2)"),
        ).alias("total_sales"),
        F.aggregate("items", F.lit(0.0), lambda acc, x: acc + F.coalesce(x["space"], F.lit(0.0))).alias("total_space"),
    )


def priority_index(priority_brand: str) -> Column:
    """The priority brand's index in a store row (NULL when absent)."""
    hit = F.filter(F.col("items"), lambda x: x["brand"] == F.lit(priority_brand))
    return F.try_element_at(hit, F.lit(1))["brand_index"]


def over_indexed_rows(frame: DataFrame, brand: str, threshold: float, decimals: int) -> DataFrame:
    """Store rows where ``brand``'s index, rounded, is at least ``threshold``:
    stores giving it too little shelf for its sales. An empty result is valid."""
    idx = priority_index(brand)
    return frame.where(rounded_index(idx, decimals) >= F.lit(threshold)).select(
        "store_id", "dbkey", "geography", "pog", idx.alias("brand_index")
    )


def under_indexed(metrics: DataFrame, threshold: float, decimals: int) -> DataFrame:
    """(store_id, dbkey, brand, brand_index) with the rounded index at most ``threshold``."""
    return metrics.where(rounded_index("brand_index", decimals) <= F.lit(threshold)).select(
        "store_id", "dbkey", "brand", "brand_index"
    )


def fair_index(metrics: DataFrame, low: float, high: float, min_sales: float, decimals: int) -> DataFrame:
    """Rows whose rounded index lies strictly between ``low`` and ``high``
    with sales above ``min_sales``: space roughly matching sales."""
    r = rounded_index("brand_index", decimals)
    return metrics.where((r > F.lit(low)) & (r < F.lit(high)) & (F.col("sales") > F.lit(min_sales))).select(
        "store_id", "dbkey", "brand", "sales", "brand_index"
    )


def unplaced_assignments(assignments: DataFrame, space: DataFrame, shares: DataFrame) -> DataFrame:
    """Assignments that never reach the metrics: 'no_space' when the planogram
    has no brand space, else 'no_sales' when the store has no sales."""
    pairs = assignments.select("store_id", "dbkey").distinct()
    spaced = space.select("dbkey").distinct().withColumn("has_space", F.lit(True))
    sold = shares.select("store_id").distinct().withColumn("has_sales", F.lit(True))
    joined = pairs.join(spaced, "dbkey", "left").join(sold, "store_id", "left")
    reason = F.when(F.col("has_space").isNull(), F.lit("no_space")).when(F.col("has_sales").isNull(), F.lit("no_sales"))
    return joined.select("store_id", "dbkey", reason.alias("reason")).where(F.col("reason").isNotNull())
