"""Keep brand space per planogram current while planogram word boxes arrive.

Word boxes are read as a file stream. Each micro-batch is written to a word
store partitioned by key bucket and batch id; a replayed batch overwrites
its own partitions, so a restart from the stream checkpoint neither loses
nor double-counts rows. The brand space of every planogram touched by the
batch is then recomputed from all of its stored words (rows of one file may
span batches) and the current table is written as a new version.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.brands import BrandCanon
from shelfspark.functions.text import planogram_key
from shelfspark.operators.space import brand_space, listing_linear_space
from shelfspark.sources.items import item_master
from shelfspark.sources.layouts import PlanogramLayout
from shelfspark.sources.planograms import listing_lines

# Planogram keys are dealt to so many folders: one for each key would mean small files without number.
BUCKETS = 64
WORD_SCHEMA = "file string, page int, x0 double, x1 double, y double, text string"


def stored_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet; other read errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest version of a versioned table (folders version=<n>), or None.

    With ``before``, only older versions count: a batch that is processed
    again starts from what it started from the first time.
    """
    df = stored_or_none(spark, path)
    if df is None:
        return None
    if before is not None:
        df = df.where(F.col("version") < before)
    top = df.agg(F.max("version")).first()[0]
    if top is None:
        return None
    return df.where(F.col("version") == top).drop("version")


class PlanogramSpaceStream:
    """State layout under ``state_dir``: checkpoint/, words/, space/."""

    def __init__(self, spark: SparkSession, state_dir: str, item_dims: DataFrame, aliases: DataFrame, layout: PlanogramLayout = PlanogramLayout()):
        self.spark = spark
        self.state_dir = state_dir
        self.layout = layout
        canon = BrandCanon(aliases)
        self.master = item_master(item_dims, canon)

    @property
    def words_path(self) -> str:
        return posixpath.join(self.state_dir, "words")

    @property
    def space_path(self) -> str:
        return posixpath.join(self.state_dir, "space")

    def current(self, before: int | None = None) -> DataFrame:
        cur = latest_version(self.spark, self.space_path, before)
        if cur is None:
            return self.spark.createDataFrame([], "dbkey bigint, brand string, space double, space_share double")
        return cur.select("dbkey", "brand", "space", "space_share")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("dbkey", planogram_key("file")).where(F.col("dbkey").isNotNull())
        keyed = keyed.withColumn("bucket", F.pmod(F.xxhash64("dbkey"), F.lit(BUCKETS)).cast("int"))
        (
            keyed.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch_id")
            .parquet(self.words_path)
        )
        touched = keyed.select("dbkey", "bucket").distinct().persist()
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        if not buckets:
            touched.unpersist()
            return
        words = self.spark.read.parquet(self.words_path).where(F.col("bucket").isin(buckets)).join(touched, "dbkey", "left_semi")
        words = words.select("file", "page", "x0", "x1", "y", "text")
        fresh = brand_space(listing_linear_space(listing_lines(words, self.layout), self.master))
        kept = self.current(before=batch_id).join(touched, "dbkey", "left_anti")
        kept.unionByName(fresh).write.mode("overwrite").parquet(posixpath.join(self.space_path, f"version={batch_id}"))
        touched.unpersist()

    def run(self, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process every word-box file available in ``source_dir`` (a folder or
        a path pattern) and stop; returns the current table.
        Files added later are picked up by the next run from the checkpoint."""
        reader = self.spark.readStream.schema(WORD_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(source_dir)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", posixpath.join(self.state_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.current()
