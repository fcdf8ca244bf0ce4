"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """About ``limit`` documents with their label, chosen by a hash of doc_id.

    Every label value gets an equal share of the limit, so rare labels are
    not drowned; values with fewer rows give all they have. Labels that are
    null and documents without text are left out. The sample is sized from
    the label counts, before any text is read, so its size stays near the
    limit for any corpus, which is what makes the broadcast of it safe.
    Returns doc_id, text, label.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).dropna()
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return documents.select("doc_id", "text").join(known, "doc_id").limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, limit / len(counts) / n))])
    spread = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(17)), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(spread < share[F.col("label")])
    return documents.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")


def outside_fold(table: DataFrame, folds: int, held_out: int) -> DataFrame:
    """The rows whose ``crc32(doc_id as text) mod folds`` is not ``held_out``."""
    return table.where(~in_fold("doc_id", folds, held_out))


def in_fold(doc_id: str, folds: int, held_out: int):
    """Whether a document belongs to the held-out fold; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == held_out, F.lit(False))
