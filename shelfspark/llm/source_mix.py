"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import fresh_work_path

WORD = r"[^\x20\x09-\x0D]+"
#: Rank intervals that a source's documents are summed in before the cut is looked up in one of them.
RANK_BINS = 8192


def word_count(text: Column | str = "text") -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: float) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_repeats`` times its own size.

    What full sources can't take is shared again among the others by weight,
    until none is above. Takes (source, source_size) and (source, weight);
    returns both with ``target``. Each step is one small aggregate.
    """
    table = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]), "left").select(sizes["source"], "source_size", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight"))
    most = F.col("source_size") * max_repeats
    level, full = 0.0, -1
    total = table.agg(F.sum("source_size")).first()[0] or 0
    while True:
        above = F.col("weight") * level > most
        taken, rest, n = table.agg(F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight"))), F.sum(above.cast("long"))).first()
        if n == full or not rest:
            return table.withColumn("target", F.when(above, most).otherwise(F.col("weight") * level))
        level, full = (total - (taken or 0.0)) / rest, n


@dataclass(frozen=True)
class MixPlan:
    """Copies to take of each document, as a rule that needs only the row and its source's figures."""

    sources: DataFrame
    sizes: DataFrame
    seed: int
    max_repeats: float

    def copies(self, documents: DataFrame) -> DataFrame:
        """The rows with their source's ``mix`` figures and the number of ``mix_copies`` to take."""
        figures = F.struct(*[c for c in self.sources.columns if c != "source"])
        plan = self.sources.select(F.col("source").alias("mix_source"), figures.alias("mix"))
        joined = documents.join(plan, F.col("source").eqNullSafe(F.col("mix_source")), "left").drop("mix_source")
        wanted = _expected(self.max_repeats, "mix.ratio", "mix.liking", documents)
        whole = F.floor(wanted)
        place = F.struct(_rank(wanted - whole, self.seed).alias("rank"), F.col("doc_id"))
        extra = (wanted > whole) & (F.col("mix.cut").isNull() | (place < F.col("mix.cut")))
        return joined.withColumn("mix_copies", (whole + extra.cast("int")).cast("int"))


def _expected(max_repeats: float, ratio: str, liking: str, documents: DataFrame) -> Column:
    """Expected copies of a document: its source's target over its size, times its preference over the source's mean."""
    preference = F.greatest(F.coalesce(F.col("preference").cast("double"), F.lit(0.0)), F.lit(0.0)) if "preference" in documents.columns else F.lit(1.0)
    return F.least(F.col(ratio) * preference / F.col(liking), F.lit(float(max_repeats)))


def _rank(chance: Column, seed: int) -> Column:
    """Pareto order: the odds of a random number over the odds of the chance of inclusion.

    Mapped from (0, infinity) to (0, 1). The number is a hash of the document's id.
    """
    number = (F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = number / (1 - number)
    return odds / (odds + chance / (1 - chance))


def plan_mix(documents: DataFrame, weights: DataFrame, max_repeats: float = 3.0, seed: int = 11) -> MixPlan:
    """Plan how often to take each document so that sources meet their targets in words.

    ``documents`` has doc_id, text, source and optionally ``preference``, by
    which some documents of a source are likelier than others; ``weights`` has
    source (null allowed) and weight, 0 where missing. A document's expected
    copies come from its source's target; their whole part is certain, and the
    fraction is its chance of one more. Documents are ranked by Pareto order
    within their source and taken in that order while that brings the
    source's words nearer to its target. No document is taken more than
    ``max_repeats`` times.

    Reruns give the same copies. Repeated rows are ranked side by side and
    share their fate. Documents of a source without any word are taken once.
    An empty table gives an empty plan. The sizes are written to the shared
    folder, so the texts are read once; the ranks of a source are summed in
    ``RANK_BINS`` intervals, so no task ever sees a whole source.
    """
    spark = documents.sparkSession
    preference = [F.col("preference")] if "preference" in documents.columns else []
    path = fresh_work_path(spark, "mix-sizes")
    documents.select("doc_id", "source", word_count().alias("size"), *preference).write.parquet(path)
    rows = spark.read.parquet(path)
    liked = F.greatest(F.coalesce(F.col("preference").cast("double"), F.lit(0.0)), F.lit(0.0)) if preference else F.lit(1.0)
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * liked).alias("liked"))
    path = fresh_work_path(spark, "mix-targets")
    targets = source_targets(totals.select("source", "source_size"), weights, max_repeats)
    targets = targets.join(totals.select(F.col("source").alias("s"), "liked"), F.col("source").eqNullSafe(F.col("s"))).drop("s", "weight")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    liking = F.when(F.col("liked") > 0, F.col("liked") / F.col("source_size")).otherwise(1.0)
    targets.select("source", "source_size", "target", ratio.alias("ratio"), liking.alias("liking")).coalesce(1).write.parquet(path)
    targets = spark.read.parquet(path)

    wanted = _expected(max_repeats, "ratio", "liking", rows)
    ranked = (
        rows.join(targets.select(F.col("source").alias("s"), "ratio", "liking"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("whole", F.floor(wanted))
        .withColumn("rank", F.when(wanted > F.col("whole"), _rank(wanted - F.col("whole"), seed)))
        .withColumn("bin", F.floor(F.col("rank") * RANK_BINS).cast("int"))
    )
    certain = F.sum(F.col("size") * F.col("whole"))
    bins = ranked.groupBy("source", "bin").agg(certain.alias("certain"), F.sum("size").alias("words"))
    source, earlier = Window.partitionBy("source"), Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        bins.select("source", "bin", F.sum("certain").over(source).alias("certain"), F.when(F.col("bin").isNotNull(), F.col("words")).otherwise(0).alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)).cast("double"))
        .withColumn("sooner", F.lag("before", 1, float("-inf")).over(source.orderBy("bin")))  # the first row too many is in the bin that passes the target or the next
        .join(targets.select(F.col("source").alias("s"), "target"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("extra", F.col("target") - F.col("certain"))
        .where(F.col("bin").isNotNull() & (F.col("sooner") <= F.col("extra")) & (F.col("before") + F.col("words") > F.col("extra")))
        .select(F.col("s"), F.col("bin").alias("b"), "before", "extra")
    )
    inside = Window.partitionBy("source", "bin").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2 > F.col("extra")
    cuts = (
        ranked.join(bins, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
        .select("source", "rank", "doc_id", passed.alias("passed"))
        .where("passed")
        .groupBy("source")
        .agg(F.min(F.struct("rank", "doc_id")).alias("cut"))
        .withColumnRenamed("source", "s")
    )
    path = fresh_work_path(spark, "mix-plan")
    targets.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").coalesce(1).write.parquet(path)
    return MixPlan(spark.read.parquet(path), rows, seed, max_repeats)


def mix_sources(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """The mixed corpus: each row as often as the plan takes it, with its own columns only."""
    rows = plan.copies(documents)
    return rows.where("mix_copies > 0").withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select(*documents.columns)
