"""Ad hoc lookups: case-insensitive filters, totals, counts, a histogram and a top-n."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_with_state(store_pogs: DataFrame, state: str) -> DataFrame:
    """Store list rows whose state equals ``state`` ignoring case (no trimming,
    no accent folding); compared under a case-insensitive collation."""
    return store_pogs.where(F.collate(F.col("desc9"), "UTF8_LCASE") == F.lit(state))


def description_starts_with(item_dims: DataFrame, prefix: str) -> DataFrame:
    """Item rows whose description begins with ``prefix`` ignoring case; the
    prefix is literal text, so '%' and '_' have no special meaning."""
    return item_dims.where(F.startswith(F.lower(F.col("item_desc")), F.lit(prefix.lower())))


def total_sales(sales: DataFrame) -> DataFrame:
    """One row: the exact decimal total of sales; NULL when there are none."""
    return sales.agg(F.sum("sales").cast("decimal(28,2)").alias("total_sales"))


def store_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id").agg(F.sum("sales").alias("total"))


def count_stores_above(sales: DataFrame, threshold: float) -> DataFrame:
    """One row: the number of stores whose total sales exceed ``threshold``."""
    return store_totals(sales).agg(F.count_if(F.col("total") > F.lit(threshold)).cast("bigint").alias("stores"))


def store_total_histogram(sales: DataFrame, bins: int) -> DataFrame:
    """Equal-width bins of store totals from the smallest store to the largest.

    Bin i spans [lo + (i-1)w, lo + iw), the last bin also holds the maximum;
    empty bins appear with 0; when every store has the same total the range
    is widened by 0.5 on each side. No rows when there are no stores. The
    range is two numbers brought to the Spark driver; binning and counting run
    distributed and are partially aggregated.
    """
    totals = store_totals(sales).select(F.col("total").cast("double").alias("v"))
    lo, hi = totals.agg(F.min("v"), F.max("v")).first()
    spark = sales.sparkSession
    if lo is None:
        return spark.range(0).select(
            F.lit(1).alias("bin"), F.lit(0.0).alias("lower"), F.lit(0.0).alias("upper"), F.lit(0).cast("bigint").alias("stores")
        )
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    edges = [lo + i * width for i in range(bins + 1)]
    bin_no = F.lit(1)
    for e in edges[1:-1]:
        bin_no = bin_no + (F.col("v") >= F.lit(e)).cast("int")
    counts = totals.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("stores"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lower = F.lit(lo) + (F.col("bin") - 1).cast("double") * F.lit(width)
    upper = F.lit(lo) + F.col("bin").cast("double") * F.lit(width)
    return frame.join(counts, "bin", "left").select(
        "bin", lower.alias("lower"), upper.alias("upper"), F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores")
    )


def first_rows_by_store(store_pogs: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows with a store number, ordered by all columns with
    NULLs last, so that the result repeats. Each partition keeps its own
    top n before the merge."""
    return (
        store_pogs.where(F.col("store_number").isNotNull())
        .orderBy(
            F.col("store_number").asc_nulls_last(),
            F.col("dbkey").asc_nulls_last(),
            F.col("desc9").asc_nulls_last(),
            F.col("pog_name").asc_nulls_last(),
        )
        .limit(n)
    )
