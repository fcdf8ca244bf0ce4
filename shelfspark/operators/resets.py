"""Shelf resets: the moves that recommendations ask for, the shelves after them, and which to do first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.running import running_totals


def space_moves(recs: DataFrame) -> DataFrame:
    """(store_id, dbkey, pog, from_brand, to_brand, inches): one row for each brand that gives space up in a store row.

    ``recs`` is a recommendation frame. The recommended brand gives nothing to
    itself, even where it frees space.
    """
    given = F.filter("alloc", lambda a: (a["freed_space"] > 0) & (a["brand"] != F.col("recommended_brand")))
    return recs.select("store_id", "dbkey", "pog", "recommended_brand", F.inline(given)).select(
        "store_id", "dbkey", "pog", F.col("brand").alias("from_brand"), F.col("recommended_brand").alias("to_brand"), F.col("freed_space").alias("inches")
    )


def reset_shelves(recs: DataFrame) -> DataFrame:
    """Each brand's space and index before and after the moves of its store row are carried out.

    Works on the brand arrays of a recommendation frame, so nothing is
    shuffled. Brands that free space keep none; the recommended brand gets
    all of it, its own included, so a store row's total stays the same. Sales
    shares are taken as unchanged. A brand without space has no index.
    """
    before = lambda x: F.coalesce(x["space"], F.lit(0.0))
    brands = F.zip_with(
        "items",
        "alloc",
        lambda x, a: F.struct(
            x["brand"].alias("brand"),
            before(x).alias("space_before"),
            (
                F.when(a["freed_space"].isNull(), before(x)).otherwise(0.0)
                + F.when(x["brand"] == F.col("recommended_brand"), F.col("space_allocation")).otherwise(0.0)
            ).alias("space_after"),
            x["brand_index"].alias("index_before"),
            x["sales_share"].alias("sales_share"),
        ),
    )
    shelves = recs.select("store_id", "dbkey", "recommended_brand", brands.alias("brands"))
    total = F.aggregate("brands", F.lit(0.0), lambda sum_, x: sum_ + x["space_after"])
    index_after = F.try_divide(100.0 * F.col("sales_share"), F.try_divide("space_after", "total"))
    return shelves.select("store_id", "dbkey", "recommended_brand", total.alias("total"), F.inline("brands")).select(
        "store_id", "dbkey", "brand", "recommended_brand", "space_before", "space_after", "index_before", index_after.alias("index_after")
    )


def reset_priorities(recs: DataFrame) -> DataFrame:
    """Store rows with an opportunity, numbered within their geography from the largest on, with running totals.

    Opportunities are whole cents, so they are summed exactly. A geography may
    hold most of all rows: they are spread over ranges (see ``running_totals``).
    """
    rows = recs.where(F.col("dollar_opportunity") > 0).select(
        "store_id", "dbkey", "geography", "recommended_brand", "dollar_opportunity", F.col("dollar_opportunity").cast("decimal(28,2)").alias("cents")
    )
    ranked = running_totals(rows, "geography", [F.desc("cents"), F.asc("store_id"), F.asc("dbkey")], "cents")
    running = F.col("running").cast("double")
    return ranked.select(
        "store_id", "dbkey", "geography", "recommended_brand", "dollar_opportunity",
        F.col("position").cast("int").alias("priority"), running.alias("running_opportunity"), (running / F.col("total").cast("double")).alias("running_share"),
    )
