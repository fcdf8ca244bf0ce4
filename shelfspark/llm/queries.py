"""Corpus preparation jobs over a folder of parquet tables.

Each function takes (spark, folder), reads ``documents`` and the tables it
needs (``labels``, ``benchmark``) whole, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm import decontamination, language, lexical_search, near_duplicates, passages, pii, quality_classifier, quality_rules, sharding, source_mix, token_alignment, token_files, toxicity
from shelfspark.llm.labelled import in_fold, labelled_sample, outside_fold
from shelfspark.session import fresh_work_path

#: Labelled documents that a classifier is fitted on, at most about this many.
FIT_ROWS = 6000
#: The same for the toxicity network, which keeps every word of them in memory.
NETWORK_FIT_ROWS = 4000
NUMBERED_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, from a classifier fitted on four fifths of the labels."""
    documents = _table(spark, folder, "documents")
    labels = outside_fold(_table(spark, folder, "labels"), 5, 0)
    weights = quality_classifier.fit(labelled_sample(documents, labels, "quality", FIT_ROWS))
    scores = quality_classifier.quality_scores(documents, weights)
    return scores.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether to keep it, by fixed rules and trees fitted on labelled documents."""
    documents = _table(spark, folder, "documents")
    trees = quality_rules.fit(labelled_sample(documents, _table(spark, folder, "labels"), "quality", FIT_ROWS))
    return quality_rules.quality_verdicts(documents, trees)


def document_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Identifying data in each document: counts by kind, all spans, and a digest of the spans of the numbered kinds."""
    found = pii.find_pii(_table(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    numbered = F.filter("spans", lambda s: s["kind"].isin(*NUMBERED_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, NUMBERED_KINDS), F.sha2(joined(numbered), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words lie in them."""
    hits = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by profiles learnt from three quarters of the documents with a known one."""
    documents = _table(spark, folder, "documents")
    profiles = language.fit(labelled_sample(documents, outside_fold(documents, 4, 2), "lang", FIT_ROWS))
    return language.languages(documents, profiles).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def rotating_weights(documents: DataFrame) -> DataFrame:
    """Target weights 5, 2 and 1 in turn for the sources by name, null last."""
    order = Window.orderBy(F.asc_nulls_last("source"))  # one row for each source
    return documents.select("source").distinct().select("source", F.array(*map(F.lit, (5.0, 2.0, 1.0)))[(F.row_number().over(order) - 1) % 3].alias("weight"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix whose sources have target weights."""
    documents = _table(spark, folder, "documents")
    plan = source_mix.plan_mix(documents, rotating_weights(documents))
    return plan.copies(plan.sizes).select("doc_id", "size", "mix.source_size", "mix.target", (F.col("mix_copies") * F.col("size")).alias("taken"), "source", F.col("mix_copies").alias("copies"))


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each document's ids are."""
    path = fresh_work_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer)
    return token_files.read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary overlap in each document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = token_alignment.align_tokenizers(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, from a network trained on two thirds of the labels."""
    documents = _table(spark, folder, "documents")
    labels = outside_fold(_table(spark, folder, "labels"), 3, 1)
    model = toxicity.fit(labelled_sample(documents, labels, "toxic", NETWORK_FIT_ROWS))
    scores = toxicity.toxicity_scores(documents, model)
    return scores.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies by shared word pairs, and which document of each group to keep."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that documents share, word for word or nearly so."""
    return passages.shared_passages(_table(spark, folder, "documents"))


def item_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty best documents for each benchmark item, by the words they have in common."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Equal weights of the shards that the corpus is dealt to.
SHARD_WEIGHTS = (1.0,) * 16


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents whole as shards, read them back, and tell each one's shard, its place there, and where it would be with one shard more."""
    path = fresh_work_path(spark, "document-shards")
    placed = sharding.place_in_shards(_table(spark, folder, "documents"), SHARD_WEIGHTS)
    sharding.write_shards(placed, path)
    text = F.coalesce("text", F.lit(""))
    figures = ((F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return spark.read.schema(placed.schema).parquet(path).select("doc_id", *figures, F.lit("key").alias("law"), "shard", "slot", sharding.shard_of("doc_id", (*SHARD_WEIGHTS, 1.0)).alias("grown_shard"))
