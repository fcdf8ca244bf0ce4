"""From raw documents to token files for training, in five stages.

``run`` applies the stages to a folder's ``documents`` table. Each stage
works on all that the one before it kept, which is written to the shared
folder and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import decontamination, language, near_duplicates, source_mix, token_files
from shelfspark.llm.labelled import labelled_sample
from shelfspark.llm.queries import FIT_ROWS, rotating_weights
from shelfspark.session import fresh_work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language from its text; documents without one go.

    Profiles are learnt from the documents that come with a language. Null,
    empty and letterless texts have none; with nothing to learn from, no text has.
    """
    profiles = language.fit(labelled_sample(docs, docs, "lang", FIT_ROWS))
    return language.set_language(docs, profiles).where(F.col("lang") != language.UNKNOWN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: that with the smallest id, once.

    Documents without words are in no group and stay; so do rows without an id.
    """
    groups = near_duplicates.near_duplicates(docs)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    path = fresh_work_path(spark, "copies")
    gone.withColumn("once", F.lit(False)).unionByName(repeated.join(gone, "doc_id", "left_anti").withColumn("once", F.lit(True))).write.parquet(path)
    marked = spark.read.parquet(path).withColumnRenamed("doc_id", "marked_id")
    single = docs.join(marked, F.col("doc_id") == F.col("marked_id"), "left_anti")
    several = docs.join(marked.where("once"), F.col("doc_id") == F.col("marked_id"), "left_semi")
    return single.unionByName(several.dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten words in a row, or all, of a benchmark item."""
    hits = decontamination.benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    path = fresh_work_path(spark, "contaminated")
    hits.where("n_hit > 0").select(F.col("doc_id").alias("hit_id")).distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), F.col("doc_id") == F.col("hit_id"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their target weights."""
    return source_mix.mix_sources(docs, source_mix.plan_mix(docs, rotating_weights(docs)))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and report where each document's ids are in them."""
    path = fresh_work_path(spark, "token-files")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.lit(path).alias("path"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns what the last one reports."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_work_path(spark, "pipeline", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
