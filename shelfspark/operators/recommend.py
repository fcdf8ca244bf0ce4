"""Space recommendations: cohorts, donors, freed space and dollar opportunity.

Each store row falls in the *priority* cohort when the priority brand's index
is at least the over threshold (the priority brand then receives the freed
space), in the *fallback* cohort when it is below (the brand with the top
index receives it), and in no cohort when the priority index is NULL.

A *donor* is any brand other than the priority and protected brands whose
index is at or below the under threshold. How much space donors free depends
on the mode (see ``ShelfConfig.freed_space_mode``).

Everything is computed per store row on the brand arrays of the store-row
frame. The only aggregation across store rows is the set of donor brands per
cohort: at most two rows, each with at most one entry per brand, so it is
broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.config import ShelfConfig
from shelfspark.functions.numeric import rounded_index
from shelfspark.operators.metrics import priority_index

COHORTS = ("priority", "fallback")


def cohort(cfg: ShelfConfig) -> Column:
    idx = rounded_index(priority_index(cfg.priority_brand), cfg.index_decimals)
    return F.when(idx >= F.lit(cfg.over_threshold), F.lit("priority")).when(
        idx < F.lit(cfg.over_threshold), F.lit("fallback")
    )


def is_donor(x: Column, cfg: ShelfConfig) -> Column:
    exempt = x["brand"].isin(cfg.priority_brand, *cfg.protected_brands)
    low = rounded_index(x["brand_index"], cfg.index_decimals) <= F.lit(cfg.under_threshold)
    return F.coalesce(~exempt & low, F.lit(False))


def top_brand(cfg: ShelfConfig) -> Column:
    """Struct (brand, key) of the brand with the largest rounded index, NULL
    counted as 0; ties go to the brand first in code-point order (items are
    in that order and only a strictly larger key replaces the leader)."""

    def key(x: Column) -> Column:
        return rounded_index(F.coalesce(x["brand_index"], F.lit(0.0)), cfg.index_decimals)

    start = F.struct(F.lit(None).cast("string").alias("brand"), F.lit(None).cast("double").alias("key"))
    return F.aggregate(
        "items",
        start,
        lambda acc, x: F.when(
            acc["key"].isNull() | (key(x) > acc["key"]), F.struct(x["brand"].alias("brand"), key(x).alias("key"))
        ).otherwise(acc),
    )


def total_space() -> Column:
    return F.aggregate("items", F.lit(0.0), lambda acc, x: acc + F.coalesce(x["space"], F.lit(0.0)))


def with_cohort(frame: DataFrame, cfg: ShelfConfig) -> DataFrame:
    """Store-row frame plus ``cohort``."""
    return frame.withColumn("cohort", cohort(cfg))


def cohort_donors(frame_with_cohort: DataFrame, cfg: ShelfConfig) -> DataFrame:
    """(cohort, donors): brands that donate in at least one store row of each cohort."""
    donors = F.transform(F.filter("items", lambda x: is_donor(x, cfg)), lambda x: x["brand"])
    return (
        frame_with_cohort.where(F.col("cohort").isNotNull())
        .select("cohort", F.explode(donors).alias("brand"))
        .groupBy("cohort")
        .agg(F.array_sort(F.collect_set("brand")).alias("cohort_donors"))
    )


def reallocation_frame(frame: DataFrame, cfg: ShelfConfig) -> DataFrame:
    """Store-row frame with cohort, totals, top brand and ``alloc``: per brand
    (brand, is_donor, share_gap, freed_space) under ``cfg.freed_space_mode``.

    For brands that donate somewhere in the cohort, share_gap is space share
    minus sales share where the brand donates and 0 elsewhere; other brands,
    and store rows in no cohort, have NULL share_gap and freed_space.
    """
    framed = with_cohort(frame, cfg)
    # Bounded: at most one row per cohort, each with at most one entry per brand.
    donors = F.broadcast(cohort_donors(framed, cfg))
    framed = framed.join(donors, "cohort", "left").withColumn("total_space", total_space())
    mode = cfg.freed_space_mode

    def alloc(x: Column) -> Column:
        donor = is_donor(x, cfg)
        in_cohort_donors = F.array_contains(F.col("cohort_donors"), x["brand"])
        gap = F.when(in_cohort_donors, F.when(donor, x["space_share"] - x["sales_share"]).otherwise(F.lit(0.0)))
        space = F.coalesce(x["space"], F.lit(0.0))
        if mode == "cohort":
            freed = F.when(in_cohort_donors, space)
        elif mode == "donor":
            freed = F.when(in_cohort_donors, F.when(donor, space).otherwise(F.lit(0.0)))
        else:
            freed = F.when(in_cohort_donors, F.col("total_space") * gap)
        return F.struct(
            x["brand"].alias("brand"), donor.alias("is_donor"), gap.alias("share_gap"), freed.alias("freed_space")
        )

    return framed.withColumn("alloc", F.transform("items", alloc)).withColumn("top", top_brand(cfg))


def donor_reallocation(realloc: DataFrame) -> DataFrame:
    """(store_id, dbkey, brand, cohort, is_donor, share_gap, freed_space), one row per metrics row."""
    return realloc.select("store_id", "dbkey", "cohort", F.inline("alloc")).select(
        "store_id", "dbkey", "brand", "cohort", "is_donor", "share_gap", "freed_space"
    )


def top_index_brand(frame: DataFrame, cfg: ShelfConfig) -> DataFrame:
    """(store_id, dbkey, top_brand, top_index) per store row."""
    top = top_brand(cfg)
    return frame.select("store_id", "dbkey", top["brand"].alias("top_brand"), top["key"].alias("top_index"))


def dollar_opportunity(allocation: Column, rate: Column) -> Column:
    """rint(100 x allocation x rate) / 100: cents, halves to even."""
    return F.rint(F.lit(100.0) * allocation * rate) / F.lit(100.0)


def recommendation_frame(realloc: DataFrame, cfg: ShelfConfig) -> DataFrame:
    """Reallocation frame restricted to store rows in a cohort, with the
    recommended brand, space allocation, its dollars per inch and the
    unrounded and rounded opportunity."""
    rec = F.when(F.col("cohort") == "priority", F.lit(cfg.priority_brand)).otherwise(F.col("top.brand"))
    allocation = F.aggregate("alloc", F.lit(0.0), lambda acc, a: acc + F.coalesce(a["freed_space"], F.lit(0.0)))
    rate = F.try_element_at(F.filter("items", lambda x: x["brand"] == F.col("recommended_brand")), F.lit(1))[
        "dollars_per_inch"
    ]
    return (
        realloc.where(F.col("cohort").isNotNull())
        .withColumn("recommended_brand", rec)
        .withColumn("space_allocation", allocation)
        .withColumn("dollars_per_inch", rate)
        .withColumn("raw_opportunity", F.col("space_allocation") * F.col("dollars_per_inch"))
        .withColumn("dollar_opportunity", dollar_opportunity(F.col("space_allocation"), F.col("dollars_per_inch")))
    )


RECOMMENDATION_COLUMNS = (
    "store_id",
    "dbkey",
    "geography",
    "pog",
    "cohort",
    "recommended_brand",
    "space_allocation",
    "dollars_per_inch",
    "dollar_opportunity",
)


def store_recommendation(recs: DataFrame) -> DataFrame:
    return recs.select(*RECOMMENDATION_COLUMNS)


def cohort_store_counts(frame: DataFrame, cfg: ShelfConfig) -> DataFrame:
    """Store rows and distinct stores per cohort; 'none' for store rows in no
    cohort. All three cohort values always appear."""
    c = F.coalesce(cohort(cfg), F.lit("none"))
    counts = frame.select(c.alias("cohort"), "store_id", "dbkey").groupBy("cohort").agg(
        F.count(F.lit(1)).alias("store_rows"), F.count_distinct("store_id").alias("stores")
    )
    all_cohorts = counts.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(v) for v in (*COHORTS, "none")])).alias("cohort")
    )
    return all_cohorts.join(counts, "cohort", "left").select(
        "cohort",
        F.coalesce("store_rows", F.lit(0)).cast("bigint").alias("store_rows"),
        F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores"),
    )


def opportunity_totals_by_mode(recs_by_mode: dict[str, DataFrame]) -> DataFrame:
    """Per mode and cohort: store rows, total allocation and total opportunity
    (sum of unrounded products, then rounded to cents). All mode and cohort
    pairs appear, with zeros when a cohort is empty."""
    parts = []
    for mode, recs in recs_by_mode.items():
        parts.append(
            recs.groupBy("cohort").agg(
                F.count(F.lit(1)).alias("store_rows"),
                F.sum("space_allocation").alias("total_allocation"),
                F.sum("raw_opportunity").alias("raw_total"),
            ).withColumn("mode", F.lit(mode))
        )
    totals = parts[0]
    for p in parts[1:]:
        totals = totals.unionByName(p)
    spark = totals.sparkSession
    grid = spark.range(1).select(
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("mode"), F.lit(c).alias("cohort")) for m in recs_by_mode for c in COHORTS])
        )
    )
    joined = grid.join(totals, ["mode", "cohort"], "left")
    return joined.select(
        "mode",
        "cohort",
        F.coalesce("store_rows", F.lit(0)).cast("bigint").alias("store_rows"),
        F.coalesce("total_allocation", F.lit(0.0)).alias("total_allocation"),
        F.coalesce(F.rint(F.lit(100.0) * F.col("raw_total")) / F.lit(100.0), F.lit(0.0)).alias("total_opportunity"),
    )


def opportunity_by_geography(recs: DataFrame) -> DataFrame:
    """Dashboard totals per (geography, recommended_brand)."""
    return recs.groupBy("geography", "recommended_brand").agg(
        F.count(F.lit(1)).alias("store_rows"),
        F.sum("space_allocation").alias("total_allocation"),
        F.sum("dollar_opportunity").alias("total_opportunity"),
    )


def donor_counts_by_cohort(reallocation: DataFrame) -> DataFrame:
    """Per cohort and donating brand: donor rows and the total space it frees."""
    return (
        reallocation.where(F.col("cohort").isNotNull())
        .groupBy("cohort", "brand")
        .agg(
            F.count_if(F.col("is_donor")).alias("donor_rows"),
            F.sum("freed_space").alias("freed_total"),
        )
        .where(F.col("donor_rows") > 0)
    )


def donor_gap_summary(reallocation: DataFrame) -> DataFrame:
    """How far donors sit from a fair share: per cohort and brand, the donor
    rows and the mean, smallest and largest share gap over them."""
    donors = reallocation.where(F.col("cohort").isNotNull() & F.col("is_donor"))
    return donors.groupBy("cohort", "brand").agg(
        F.count(F.lit(1)).alias("donor_rows"),
        F.avg("share_gap").alias("mean_share_gap"),
        F.min("share_gap").alias("min_share_gap"),
        F.max("share_gap").alias("max_share_gap"),
    )
