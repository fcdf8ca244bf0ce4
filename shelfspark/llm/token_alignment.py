"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Tokens and the bytes of a text form an incidence matrix for each tokenizer.
The product of one with the other's transpose has an entry for each pair of
tokens that overlap. Where tokens of both end at the same byte, the text falls
into groups; tokens and groups form two more matrices, whose product links all
tokens of a group.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.incidence import Rows
from shelfspark.llm.key_numbers import KeyNumbers
from shelfspark.llm.piece_encoder import BytePairEncoder, SentencePieceEncoder, TextPieces, byte_level_tokens, sentence_piece_tokens
from shelfspark.llm.words import byte_slices, mix, sums, text_blocks
from shelfspark.session import fresh_work_path

#: Pairs of ids whose counts a worker holds at a time; more pairs take more passes over the ids.
PAIRS_AT_ONCE = 1 << 22
#: Bytes of text whose matrices are multiplied at a time, about.
SLICE_BYTES = 1 << 20
_IDS = "row long, doc_id {}, a binary, b binary"


@lru_cache(1)
def _encoders(a: str, b: bytes) -> tuple[BytePairEncoder, SentencePieceEncoder]:
    """The encoders of all tasks of a worker."""
    return BytePairEncoder(a, plain_specials=True), SentencePieceEncoder(b)


def encode_twice(documents: DataFrame, byte_pair_file: str, sentence_piece_file: str) -> DataFrame:
    """Ids of each text by both tokenizers: (row, doc_id, a, b), ids as unsigned integers of four bytes.

    Both get the text behind one space. Texts that are null or empty, or
    that the ids of one tokenizer do not spell, have none. Strings of special
    tokens in a text are plain text.
    """
    from tokenizers import Tokenizer

    with open(sentence_piece_file, "rb") as file:
        models = documents.sparkSession.sparkContext.broadcast((Tokenizer.from_file(byte_pair_file).to_str(), file.read()))

    def encode(batches):
        encoders = _encoders(*models.value)
        for batch, data, bounds in text_blocks(batches):
            filled = np.diff(bounds) > 0
            spaced = np.insert(data, bounds[:-1][filled], 32)
            bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
            pieces = TextPieces(spaced, bounds)
            found = [encoder.ids(pieces) for encoder in encoders]
            spelled = filled.copy()
            for encoder, (ids, begins) in zip(encoders, found):
                spelled &= sums(encoder.token_sizes[ids], begins) == np.diff(bounds)
            columns = []
            for ids, begins in found:
                counts = np.diff(begins)
                ids = ids[np.repeat(spelled, counts)].astype(np.uint32)
                ends = np.concatenate([[0], np.cumsum(counts * spelled)]) * 4
                columns.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["row", "doc_id", "a", "b"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(encode, _IDS.format(documents.schema["doc_id"].dataType.simpleString()))


def token_sizes(byte_pair_file: str, sentence_piece_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that each token of both vocabularies covers."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokens = byte_level_tokens(Tokenizer.from_file(byte_pair_file)), sentence_piece_tokens(SentencePieceProcessor(model_file=sentence_piece_file))
    return tuple(np.array(list(map(len, of)), np.int64) for of in tokens)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a column as one array, and where each row's begin."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data[int(ends[0]) : int(ends[-1])] if data is not None else b"", np.uint32).astype(np.int64), (ends - ends[0]) // 4


class Alignment:
    """The tokens of a block of texts by two tokenizers whose tokens spell the same bytes."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_begins: np.ndarray, b_begins: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.b, self.a_begins, self.b_begins = a, b, a_begins, b_begins
        self.a_bytes, self.b_bytes = a_sizes[a], b_sizes[b]
        a_ends, b_ends = np.cumsum(self.a_bytes), np.cumsum(self.b_bytes)
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        #: The group of each token; groups are numbered through the block.
        self.a_groups, self.b_groups = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        self.n_groups = len(common)
        #: Slices of whole groups: where they begin in groups, and in each tokenizer's tokens.
        cuts = np.searchsorted(common, np.arange(SLICE_BYTES, common[-1] if len(common) else 0, SLICE_BYTES)) + 1
        self.slices = np.unique(np.concatenate([[0], cuts, [len(common)]]))

    def _product(self, matrices) -> tuple[np.ndarray, np.ndarray]:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for first, last in zip(self.slices[:-1], self.slices[1:]):
            (a, z), (b, y) = np.searchsorted(self.a_groups, (first, last)), np.searchsorted(self.b_groups, (first, last))
            left, right = matrices(slice(a, z), slice(b, y), first, last)
            rows, columns = (left @ right).pairs()
            parts.append((rows + a, columns + b))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def overlaps(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that have a byte in common, by their places."""

        def matrices(a, b, first, last):
            right = Rows.covering(self.b_bytes[b])
            return Rows.covering(self.a_bytes[a]), right.transposed(int(right.begins[-1]))

        return self._product(matrices)

    def groupmates(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens in the same group, by their places."""

        def matrices(a, b, first, last):
            return Rows.members(self.a_groups[a] - first), Rows.members(self.b_groups[b] - first).transposed(int(last - first))

        return self._product(matrices)

    def groups_in_texts(self) -> np.ndarray:
        """The number of groups of each text."""
        return np.diff(np.append(self.a_groups + 1, 0)[self.a_begins - 1])  # the token before each text's first ends a group, if there is one

    def group_texts(self) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers in order."""
        last_a = np.diff(self.a_groups, append=self.n_groups) > 0
        last_b = np.diff(self.b_groups, append=self.n_groups) > 0
        place_a = np.arange(len(self.a)) + np.searchsorted(self.b_groups, self.a_groups)
        place_b = np.arange(len(self.b)) + np.searchsorted(self.a_groups, self.b_groups, "right")
        marks = np.empty(len(self.a) + len(self.b), np.int64)
        marks[place_a] = self.a * 3 + last_a
        marks[place_b] = self.b * 3 + 2 * last_b
        written = list(map(_marked().__getitem__, marks.tolist()))
        begins = (self.a_begins + self.b_begins).tolist()
        return ["".join(written[i:j])[:-1] for i, j in zip(begins, begins[1:])]


@lru_cache(1)
def _marked() -> dict:
    """Ids written out with the mark behind them: a comma, a bar after a group's last of the first tokenizer, a semicolon after its last of the other."""

    class Written(dict):
        def __missing__(self, key):
            self[key] = f"{key // 3}{',|;'[key % 3]}"
            return self[key]

    return Written()


def _aligned(batches, a_sizes: np.ndarray, b_sizes: np.ndarray, first: int = 0):
    for part in byte_slices(batches, first, first + 1, size=SLICE_BYTES):
        (a, a_begins), (b, b_begins) = _flat(part.column(first)), _flat(part.column(first + 1))
        yield part, Alignment(a, b, a_begins, b_begins, a_sizes, b_sizes)


def pair_counts(encoded: DataFrame, a_sizes: np.ndarray, b_sizes: np.ndarray, links: str = "overlaps") -> DataFrame:
    """How many links of all texts hold each pair of ids: (a, b, n).

    ``links`` names the links of an ``Alignment``: overlaps or groupmates. Tasks
    sum up what they see before anything is shuffled.
    """

    def count(batches):
        _encoders.cache_clear()  # a worker that has encoded texts before needs their room for the counts
        numbers, pairs, counts = KeyNumbers(PAIRS_AT_ONCE), np.zeros(PAIRS_AT_ONCE, np.int64), np.zeros(PAIRS_AT_ONCE, np.int64)

        def summed():
            found = pairs[: numbers.size]
            return pa.RecordBatch.from_arrays([pa.array(found >> 32), pa.array(found & 0xFFFFFFFF), pa.array(counts[: numbers.size].copy())], ["a", "b", "n"])

        for _, block in _aligned(batches, a_sizes, b_sizes):
            at_a, at_b = getattr(block, links)()
            for i in range(0, len(at_a), PAIRS_AT_ONCE):
                own, n = np.unique((block.a[at_a[i : i + PAIRS_AT_ONCE]] << 32) | block.b[at_b[i : i + PAIRS_AT_ONCE]], return_counts=True)
                keys = mix(own.astype(np.uint64))
                new = numbers.find(keys) < 0
                if numbers.size + new.sum() > PAIRS_AT_ONCE:
                    yield summed()
                    numbers, counts, new = KeyNumbers(PAIRS_AT_ONCE), np.zeros(PAIRS_AT_ONCE, np.int64), np.ones(len(own), bool)
                pairs[numbers.size : numbers.size + new.sum()] = own[new]
                numbers.add(keys[new])
                counts[numbers.find(keys)] += n
        if numbers.size:
            yield summed()

    return encoded.select("a", "b").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


@lru_cache(1)
def _counted(shared) -> tuple[KeyNumbers, np.ndarray, np.ndarray]:
    """A part of the pair counts, once for all tasks of a worker."""
    pairs, counts, best = shared.value
    numbers = KeyNumbers(len(pairs))
    numbers.add(mix(pairs.astype(np.uint64)))
    return numbers, counts, best


def align_tokenizers(documents: DataFrame, byte_pair_file: str, sentence_piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each text.

    Returns for each document: doc_id; n_a and n_b, its tokens by each; n_groups;
    n_links, its overlaps; n_best, those whose pair of ids is linked as often in all texts as any pair
    with that second id; count_sum, the sum of their pairs' counts; groups,
    all ids by group as text. Null, empty and unspelled texts have zeros and
    an empty ``groups``. Repeated rows are counted as often as they come; an
    empty table gives an empty one.

    The ids are written to the shared folder, so texts are encoded once. Pair
    counts go to the workers in parts of ``PAIRS_AT_ONCE``, whatever their number.
    """
    spark: SparkSession = documents.sparkSession
    path = fresh_work_path(spark, "aligned-ids")
    encode_twice(documents, byte_pair_file, sentence_piece_file).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)
    a_sizes, b_sizes = token_sizes(byte_pair_file, sentence_piece_file)

    path = fresh_work_path(spark, "pair-counts")
    most = F.max("n").over(Window.partitionBy("b"))  # at most a row for each id of the first tokenizer
    pair_counts(encoded, a_sizes, b_sizes).select(F.shiftleft("a", 32).bitwiseOR(F.col("b")).alias("pair"), "n", (F.col("n") == most).alias("best")).write.parquet(path)
    counts = spark.read.parquet(path)
    parts = max(1, -(-counts.count() * 5 // (PAIRS_AT_ONCE * 4)))  # parts differ a little in size

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    current = encoded.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        found = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow()
        shared = spark.sparkContext.broadcast(tuple(found[c].to_numpy() for c in ("pair", "n", "best")))

        def look_up(batches, shared=shared, last=part == parts - 1):
            numbers, n, best = _counted(shared)
            for rows, block in _aligned(batches, a_sizes, b_sizes, 2):
                at_a, at_b = block.overlaps()
                number = numbers.find(mix(((block.a[at_a] << 32) | block.b[at_b]).astype(np.uint64)))
                begins = np.searchsorted(at_a, block.a_begins)
                known = number >= 0
                add = lambda column, values: pa.array(rows.column(column).to_numpy() + sums(np.where(known, values[number], 0).astype(np.int64), begins))
                totals = [add("n_best", best), add("count_sum", n)] if len(n) else [rows.column("n_best"), rows.column("count_sum")]
                if last:
                    figures = [np.diff(block.a_begins), np.diff(block.b_begins), block.groups_in_texts(), np.diff(begins)]
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, figures), *totals, pa.array(block.group_texts(), pa.string())], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
                else:
                    yield pa.RecordBatch.from_arrays([*rows.columns[:4], *totals], rows.schema.names)

        if part == parts - 1:
            return current.mapInArrow(look_up, f"doc_id {doc_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
        path = fresh_work_path(spark, "aligned-ids")
        current.mapInArrow(look_up, _IDS.format(doc_type) + ", n_best long, count_sum long").write.option("compression", "zstd").parquet(path)
        current = spark.read.parquet(path)
