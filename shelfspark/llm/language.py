"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.words import U64, mix, text_blocks

UNKNOWN = "und"
#: N-grams in a profile.
RANKS = 300
_GRAM_BITS, _COUNT_BITS = 34, 20


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _counted_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of one to three characters within words, a word's edges included.

    Returns for each text and distinct n-gram: the text's number, the n-gram's
    hash, its count; ordered by text and hash.
    """
    lower = [t.lower() for t in texts]
    chars = np.frombuffer((" " + " ".join(lower) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    chars = np.where(letter, chars, 0)[keep].astype(U64)
    owner = np.repeat(np.arange(len(lower), dtype=U64), [len(t) + 1 for t in lower])
    owner = np.append(np.append(U64(0), owner)[keep], U64(0))
    chars = np.append(chars, U64(0))
    a, b, c = chars[:-2], chars[1:-1], chars[2:]
    whole = b > 0
    grams = [chars[chars > 0], (a | b << U64(21) | U64(1 << 62))[(a > 0) | whole], (a | b << U64(21) | c << U64(42))[whole] ^ U64(1 << 63)]
    owners = [owner[chars > 0], np.where(a > 0, owner[:-2], owner[1:-1])[(a > 0) | whole], owner[1:-1][whole]]
    keys = np.concatenate(owners) << U64(_GRAM_BITS) | mix(np.concatenate(grams)) >> U64(64 - _GRAM_BITS)
    keys.sort()
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(begins, len(keys)))
    keys = keys[begins]
    return (keys >> U64(_GRAM_BITS)).astype(np.int64), keys & U64(2**_GRAM_BITS - 1), counts


def _strings(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]


def fit(sample: DataFrame) -> dict[str, np.ndarray]:
    """Profiles from (doc_id, text, label) rows: the most frequent n-grams of each label, in order.

    Counts are summed by Spark; only ``RANKS`` n-grams a language reach the driver.
    """

    def count(batches):
        for batch, _, _ in text_blocks(batches, max_bytes=1 << 18):
            label = batch.column(2).dictionary_encode()
            owner, grams, counts = _counted_ngrams(_strings(batch))
            table = pa.table({"label": label.indices.take(pa.array(owner)), "gram": grams.astype(np.int64), "n": counts}).group_by(["label", "gram"]).aggregate([("n", "sum")]).combine_chunks()
            for part in table.to_batches():
                yield pa.RecordBatch.from_arrays([label.dictionary.take(part.column(0)), part.column(1), part.column(2)], ["label", "gram", "n"])

    counts = sample.mapInArrow(count, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("label").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= RANKS).orderBy("label", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["label"], []).append(row["gram"])
    return {k: np.array(v, U64) for k, v in profiles.items()}


def _guesser(documents: DataFrame, profiles: dict[str, np.ndarray]):
    """A function that gives the languages and scores of a batch's texts."""
    names = sorted(profiles)
    known = np.unique(np.concatenate([*profiles.values(), np.zeros(0, U64)]))
    places = np.full((len(known) + 1, len(names)), -1, np.int32)
    for k, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))
    model = documents.sparkSession.sparkContext.broadcast((known, places))

    def guess(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        known, places = model.value
        labels = np.array([*names, UNKNOWN], object)
        owner, grams, counts = _counted_ngrams(_strings(batch))
        rare = (2**_COUNT_BITS - 1 - np.minimum(counts, 2**_COUNT_BITS - 1)).astype(U64)
        keys = np.sort(owner.astype(U64) << U64(_GRAM_BITS + _COUNT_BITS) | rare << U64(_GRAM_BITS) | grams)
        owner = (keys >> U64(_GRAM_BITS + _COUNT_BITS)).astype(np.int64)
        begins = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        rank = np.arange(len(keys)) - begins[owner]
        top = rank < RANKS
        owner, rank, grams = owner[top], rank[top], keys[top] & U64(2**_GRAM_BITS - 1)
        used = np.bincount(owner, minlength=batch.num_rows)
        best, where = np.full(batch.num_rows, np.inf), np.full(batch.num_rows, len(names))
        at = np.searchsorted(known, grams)
        at[known[np.minimum(at, len(known) - 1)] != grams if len(known) else slice(None)] = len(known)
        for k in range(len(names)):
            place = places[at, k]
            far = np.bincount(owner, np.where(place < 0, RANKS, np.abs(place - rank)), batch.num_rows)
            nearer = (far < best) & (used > 0)
            best[nearer], where[nearer] = far[nearer], k
        score = np.where(where < len(names), 1 - best / np.maximum(used * RANKS, 1), 0.0)
        return pa.array(labels[where], pa.string()), pa.array(score)

    return guess


def languages(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The language of every whole text: (doc_id, lang_pred, score), one row for each input row.

    A text's own ``RANKS`` most frequent n-grams are compared with each
    profile: the distance is the sum of how far each is out of place, or
    ``RANKS`` where the profile lacks it. The nearest profile wins, the first
    by name on ties. ``score`` is 1 less that distance as a share of the
    largest possible. Texts that are null or without a letter, and all texts
    if there are no profiles, get ``und`` and 0. Other columns are ignored,
    whatever their names.
    """
    guess = _guesser(documents, profiles)

    def label(batches):
        for batch, _, _ in text_blocks(batches, max_bytes=1 << 18):
            yield pa.RecordBatch.from_arrays([batch.column(0), *guess(batch)], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(label, "doc_id long, lang_pred string, score double")


def set_language(documents: DataFrame, profiles: dict[str, np.ndarray], column: str = "lang") -> DataFrame:
    """The documents with all their columns, ``column`` holding the language found as by ``languages``."""
    guess = _guesser(documents, profiles)
    place = documents.columns.index(column)

    def label(batches):
        for batch, _, _ in text_blocks(batches, max_bytes=1 << 18):
            yield batch.set_column(place, column, guess(batch)[0])

    return documents.withColumn(column, F.col(column).cast("string")).mapInArrow(label, documents.withColumn(column, F.lit("")).schema)
