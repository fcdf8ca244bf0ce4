"""Ranked lexical search: the best documents for each of a set of queries, by exact scores.

Documents are searched in blocks. In a block, each term has a list of its
documents by falling impact, the part of a score that it gives. Lists are read
only forwards, and nothing is looked up by document: what has been read
gives each document a lower and an upper limit of its score. Reading goes on
until no other document can enter the best ones and their scores are final.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.key_numbers import KeyNumbers
from shelfspark.llm.piece_encoder import gathered
from shelfspark.llm.words import PLAIN_WORDS, Words, text_blocks
from shelfspark.session import fresh_work_path

#: Terms of queries that are searched for at a time, about; more queries take more passes.
TERMS_AT_ONCE = 2_000_000
#: Postings and documents in a block, about.
BLOCK_POSTINGS = 4_000_000
BLOCK_DOCUMENTS = 200_000
_IMPACT_BITS = 40
_MOST = (1 << _IMPACT_BITS) - 1


def _terms(batches):
    """The distinct term hashes of each query text: (item_id, term)."""
    for batch, data, bounds in text_blocks(batches):
        words = Words(data, bounds, PLAIN_WORDS, lower=True)
        texts, hashes = words.texts(), words.hashes()
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(texts)), pa.array(hashes.view(np.int64))], ["item_id", "term"])


class ImpactLists:
    """For each term its documents and impacts, by falling impact."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_documents: int):
        keys = (terms.astype(np.int64) << _IMPACT_BITS) | (_MOST - impacts)
        order = np.argsort(keys)
        self.keys, self.documents, self.n_documents = keys[order], documents[order], n_documents

    def begins(self, terms: np.ndarray, above: np.ndarray | int = _MOST) -> np.ndarray:
        """Where each term's impacts of at most ``above`` begin."""
        return np.searchsorted(self.keys, (terms << _IMPACT_BITS) | (_MOST - above))

    def impacts(self, at: np.ndarray) -> np.ndarray:
        return _MOST - (self.keys[at] & _MOST)

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the best ``k`` for the terms, all ties included, and their exact scores."""
        at, end = self.begins(terms), self.begins(terms + 1)
        documents, lists, gains = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        wanted = None  # once no other document can enter: which ones still can
        while True:
            unread = at < end
            next_impacts = np.zeros(len(terms))
            next_impacts[unread] = self.impacts(at[unread])
            rest = next_impacts.sum()
            lower = np.bincount(documents, gains, self.n_documents)
            upper = lower + rest - np.bincount(documents, next_impacts[lists], self.n_documents)
            needed = max(np.partition(lower, -k)[-k], 1) if self.n_documents >= k else 1
            if rest < needed:
                wanted = upper >= needed
                found = np.flatnonzero(wanted)
                if (lower[found] == upper[found]).all():
                    return found, lower[found].astype(np.int64)
                kept = wanted[documents]
                documents, lists, gains = documents[kept], lists[kept], gains[kept]
            stop = np.minimum(self.begins(terms, int(next_impacts.max()) // 2), end)
            places = gathered(at, np.maximum(stop - at, 0))
            numbers = np.repeat(np.arange(len(terms)), np.maximum(stop - at, 0))
            read = self.documents[places]
            if wanted is not None:
                kept = wanted[read]
                places, numbers, read = places[kept], numbers[kept], read[kept]
            documents, lists = np.concatenate([documents, read]), np.concatenate([lists, numbers])
            gains = np.concatenate([gains, self.impacts(places)])
            at = np.maximum(at, stop)


def _postings(documents: DataFrame, hashes: np.ndarray) -> DataFrame:
    """For each document its number of terms and, of the given ones, which it has how often."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(hashes)

    def count(batches):
        numbers = KeyNumbers(len(vocabulary.value))
        numbers.add(vocabulary.value)
        for batch, data, bounds in text_blocks(batches):
            words = Words(data, bounds, PLAIN_WORDS, lower=True)
            found = numbers.find(words.hashes())
            hit = np.flatnonzero(found >= 0)
            pairs, times = np.unique((words.texts()[hit] << 32) | found[hit], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs >> 32, np.arange(batch.num_rows + 1)).astype(np.int32))
            columns = [pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(times.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.counts.astype(np.int64)), *[pa.ListArray.from_arrays(offsets, c) for c in columns]], ["doc_id", "n", "terms", "times"])

    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, times array<long>")


def _holders(postings: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents have each term."""

    def count(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    found = postings.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(n_terms, np.int64)
    holders[found["term"].to_numpy()] = found["n"].to_numpy()
    return holders


def _length_terms(n: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """50 + 50 * n * documents div terms: 100 for a document of mean length."""
    if 50 * int(n.max(initial=0)) * documents >= 1 << 63:
        n = n.astype(object)
    return (50 + 50 * n * documents // terms).astype(np.int64)


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each item: (item_id, rank, doc_id, score).

    Terms are runs of ASCII letters, digits and all characters beyond ASCII,
    in the whole texts, A-Z in lower case; they are compared by a 64-bit hash.
    A term in few documents weighs more, repeats count ever less, and long
    documents need more of them; all scores are exact integers. Equal scores
    are ranked by ascending doc_id, null last. Only scores above 0 count, so an
    item without terms, or with none that a document has, gives no rows.

    Rows of ``items`` (item_id, text) that share an id are one item with all
    their terms; so are those without an id. Repeated documents are ranked
    side by side. Null and empty texts have no terms and are never found. The
    texts are read once for each ``TERMS_AT_ONCE`` terms of items.
    """
    spark = documents.sparkSession
    item_type = items.schema["item_id"].dataType.simpleString()
    path = fresh_work_path(spark, "search-items")
    items.select("item_id", "text").mapInArrow(_terms, f"item_id {item_type}, term long").distinct().write.parquet(path)
    wanted = spark.read.parquet(path)
    parts = max(1, -(-wanted.count() // TERMS_AT_ONCE))
    best = None
    for part in range(parts):
        found = _search(documents, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), k, item_type)
        best = found if best is None else best.unionByName(found)
    # Blocks of documents are brought together in two steps, so that no task gets an item's rows of all blocks.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item_id"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def _search(documents: DataFrame, wanted: DataFrame, k: int, item_type: str) -> DataFrame:
    """The best ``k`` documents of each block for each item."""
    spark = documents.sparkSession
    pairs = wanted.toArrow().combine_chunks()
    item_numbers = pairs["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    hashes, terms = np.unique(pairs["term"].to_numpy().view(np.uint64), return_inverse=True)
    by_item = np.argsort(item_numbers.indices.to_numpy(), kind="stable")
    begins = np.searchsorted(item_numbers.indices.to_numpy()[by_item], np.arange(len(item_numbers.dictionary) + 1))

    path = fresh_work_path(spark, "search-postings")
    _postings(documents, hashes).write.parquet(path)
    postings = spark.read.parquet(path)
    n_documents, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in _holders(postings, len(hashes)).tolist()]
    shared = spark.sparkContext.broadcast((item_numbers.dictionary, terms[by_item].astype(np.int64), begins, np.array(weights, np.int64)))

    def search(batches):
        rows, size = [], [0, 0]
        for batch in batches:
            rows.append(batch)
            size = [size[0] + batch.num_rows, size[1] + len(batch.column(2).flatten())]
            if size[0] >= BLOCK_DOCUMENTS or size[1] >= BLOCK_POSTINGS:
                yield from _search_block(pa.Table.from_batches(rows).combine_chunks(), *shared.value, n_documents, n_terms, k)
                rows, size = [], [0, 0]
        if size[1]:
            yield from _search_block(pa.Table.from_batches(rows).combine_chunks(), *shared.value, n_documents, n_terms, k)

    doc_type = postings.schema["doc_id"].dataType.simpleString()
    return postings.mapInArrow(search, f"item_id {item_type}, doc_id {doc_type}, score long")


def _search_block(block: pa.Table, items: pa.Array, terms: np.ndarray, begins: np.ndarray, weights: np.ndarray, n_documents: int, n_terms: int, k: int):
    column = lambda name: block[name].chunk(0)
    doc_ids, has = column("doc_id"), column("terms").flatten().to_numpy()
    times = column("times").flatten().to_numpy()
    owner = np.repeat(np.arange(len(doc_ids)), pc.list_value_length(column("terms")).to_numpy())
    lengths = _length_terms(column("n").to_numpy(), n_documents, n_terms)
    impacts = weights[has] * (1_000_000_000 * times // (1000 * times + 20 * lengths[owner]))
    given = impacts > 0
    lists = ImpactLists(has[given], owner[given], impacts[given], len(doc_ids))
    place = np.empty(len(doc_ids), np.int64)
    place[pc.sort_indices(doc_ids).to_numpy()] = np.arange(len(doc_ids))
    numbers, found, scores = [], [], []
    for number, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
        documents, score = lists.best(terms[a:b], k)
        order = np.lexsort((place[documents], -score))[:k]
        numbers.append(np.full(len(order), number))
        found.append(documents[order])
        scores.append(score[order])
    if numbers:
        take = lambda array, at: array.take(pa.array(np.concatenate(at)))
        yield pa.RecordBatch.from_arrays([take(items, numbers), take(doc_ids, found), pa.array(np.concatenate(scores))], ["item_id", "doc_id", "score"])
