"""Linear shelf space per listing line and per brand and planogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def listing_linear_space(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Listing lines matched to the item master on exact UPC text.

    A UPC listed twice in the master gives two rows (its space counts twice);
    a line with no match, or a NULL UPC, gives none. linear_space = facings x
    width. The master is the small side; adaptive execution broadcasts it
    when its runtime size allows and splits skewed UPCs otherwise.
    """
    m = master.where(F.col("upc").isNotNull()).select("upc", "brand", "width")
    return lines.join(m, "upc").select(
        "file",
        "page",
        "row_no",
        "dbkey",
        "upc",
        "brand",
        "facings",
        "width",
        (F.col("facings") * F.col("width")).alias("linear_space"),
    )


def brand_space(linear: DataFrame) -> DataFrame:
    """(dbkey, brand, space, space_share) for every planogram and brand with a listing.

    Space sums belong to the brand on their rows (NULLs skipped, 0 when all
    are NULL); lines of all files sharing a key are pooled. The share divides
    by the planogram's total and is NULL when that total is 0. The sum is
    partially aggregated before the shuffle; the share window then runs on
    one row per brand and planogram.
    """
    per_brand = (
        linear.where(F.col("brand").isNotNull())
        .groupBy("dbkey", "brand")
        .agg(F.coalesce(F.sum("linear_space"), F.lit(0.0)).alias("space"))
    )
    total = F.sum("space").over(Window.partitionBy("dbkey"))
    return per_brand.withColumn("space_share", F.try_divide(F.col("space"), total))


def lines_without_master(lines: DataFrame, item_dims: DataFrame) -> DataFrame:
    """Listing lines whose UPC is NULL or matches no item master UPC exactly."""
    known = item_dims.where(F.col("upc").isNotNull()).select("upc")
    return lines.join(known, "upc", "left_anti").select("file", "page", "row_no", "dbkey", "upc", "description")


def planogram_extraction_totals(lines: DataFrame, linear: DataFrame, space_table: DataFrame) -> DataFrame:
    """Per planogram key: listing lines read, lines matched to the item master,
    brands with space and total linear inches, to check extraction per layout.
    Every input is aggregated per key before the keyed joins."""
    read = lines.groupBy("dbkey").agg(F.count(F.lit(1)).alias("listing_lines"))
    matched = linear.select("file", "page", "row_no", "dbkey").distinct().groupBy("dbkey").agg(
        F.count(F.lit(1)).alias("matched_lines")
    )
    totals = space_table.groupBy("dbkey").agg(
        F.count(F.lit(1)).alias("brands"), F.sum("space").alias("total_space")
    )
    return (
        read.join(matched, "dbkey", "left")
        .join(totals, "dbkey", "left")
        .select(
            "dbkey",
            F.col("listing_lines").cast("bigint"),
            F.coalesce("matched_lines", F.lit(0)).cast("bigint").alias("matched_lines"),
            F.coalesce("brands", F.lit(0)).cast("bigint").alias("brands"),
            F.coalesce("total_space", F.lit(0.0)).alias("total_space"),
        )
    )
