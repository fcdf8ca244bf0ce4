"""Substring de-duplication: shared word runs are chained and aligned to fuzzy passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.shared_seeds import SPAN, part_count, seed_matches, sorted_matches
from shelfspark.llm.words import PLAIN_WORDS, U64, Words, byte_slices, text_blocks
from shelfspark.session import fresh_work_path

#: A gap of so many words in both texts costs a chain as much as a seed brings.
GAP = 32
#: Score of a differing word when a passage's ends are first extended; an equal one scores 1.
MISMATCH = -3
#: So many words may differ in a row there.
RESUME = 8
#: Word ranges are rounded to so many words.
ROUND = 32
CHAINS = "doc_id long, other_id long, stretches array<long>"


class _Fenwick:
    """The best score with a position up to a given one."""

    def __init__(self, size: int):
        self.best = [(-np.inf, -1)] * (size + 1)

    def put(self, position: int, score: tuple[float, int]) -> None:
        while position < len(self.best):
            self.best[position] = max(self.best[position], score)
            position += position & -position

    def get(self, position: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while position:
            found = max(found, self.best[position])
            position &= position - 1
        return found


def chain(stretches: np.ndarray) -> list[list[int]]:
    """Chain stretches (start, end, other start, other end) that follow each other in both texts.

    A stretch brings its length; a step to the next costs its gaps in both
    texts. As that cost is a sum over both texts, the best stretch to come from
    is a prefix maximum over ends in the other text, kept in a Fenwick tree
    while stretches enter by their ends in the first. Chains that a step would
    cost more than they have start anew. Returns the numbers of the stretches
    of each chain, in order; no stretch is in two.
    """
    if len(stretches) == 1:
        return [[0]]
    cost = SPAN / (2 * GAP)
    start, end, other_start, other_end = stretches.T.tolist()
    places = sorted(set(other_end))
    rank = {p: i + 1 for i, p in enumerate(places)}
    tree = _Fenwick(len(places))
    ending = sorted(range(len(start)), key=end.__getitem__)
    score, come = [0.0] * len(start), [-1] * len(start)
    entered = 0
    for i in sorted(range(len(start)), key=lambda i: (start[i], end[i])):
        while entered < len(ending) and end[ending[entered]] <= start[i]:
            j = ending[entered]
            tree.put(rank[other_end[j]], (score[j] + cost * (end[j] + other_end[j]), j))
            entered += 1
        gain, j = tree.get(int(np.searchsorted(places, other_start[i], "right")))
        gain -= cost * (start[i] + other_start[i])
        score[i] = end[i] - start[i] + max(gain, 0.0)
        come[i] = j if gain > 0 else -1
    used, chains = set(), []
    for i in sorted(range(len(start)), key=lambda i: -score[i]):
        own = []
        while i >= 0 and i not in used:
            used.add(i)
            own.append(i)
            i = come[i]
        if own:
            chains.append(own[::-1])
    return chains


def _chain_pairs(rows: np.ndarray, least: int) -> pa.RecordBatch:
    """Chain the sorted matches (doc_id, other_id, word, other_word) of each pair of documents.

    Chains whose stretches have fewer than ``least`` words are dropped.
    """
    same = (np.diff(rows[:, 0]) == 0) & (np.diff(rows[:, 1]) == 0)
    step = np.diff(rows[:, 2])
    on = same & (step == np.diff(rows[:, 3])) & (step <= GAP)
    begins = np.flatnonzero(np.concatenate([[True], ~on])) if len(rows) else np.zeros(0, np.int64)
    ends = np.append(begins[1:], len(rows))[: len(begins)] - 1
    stretches = np.stack([rows[begins, 2], rows[ends, 2] + SPAN, rows[begins, 3], rows[ends, 3] + SPAN], 1)
    lengths = stretches[:, 1] - stretches[:, 0]
    pair = np.flatnonzero(np.concatenate([[True], (np.diff(rows[begins, :2], axis=0) != 0).any(1)])) if len(rows) else begins
    out = []
    for a, b in zip(pair, np.append(pair[1:], len(begins))):
        doc_id, other_id = rows[begins[a], :2].tolist()
        out += [(doc_id, other_id, stretches[a:b][own].ravel().tolist()) for own in chain(stretches[a:b]) if lengths[a:b][own].sum() >= least]
    columns = list(zip(*out, strict=True)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.int64()))], ["doc_id", "other_id", "stretches"])


def _equal_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """The most words that two runs have in common in the same order, with a bit for each word of ``a`` (Hyyrö, 2004)."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = row = (1 << len(a)) - 1
    for word in b.tolist():
        met = row & places.get(word, 0)
        row = (row + met | row - met) & every
    return len(a) - row.bit_count()


def _reach(a: np.ndarray, b: np.ndarray, mismatch: int) -> tuple[int, int, int]:
    """How far two texts are worth following from their beginnings: words of each, and the equal words on the way.

    Behind a difference, the texts go on at the nearest two words that are equal again.
    """
    i = j = equal = score = 0
    best = (0, 0, 0, 0)
    while True:
        size = 64
        while True:
            n = min(size, len(a) - i, len(b) - j)
            same = a[i : i + n] == b[j : j + n]
            run = n if same.all() else int(same.argmin())
            i, j, equal, score = i + run, j + run, equal + run, score + run
            if run < size:
                break
            size *= 4
        best = max(best, (score, i, j, equal))
        x, y = a[i : i + RESUME + 2], b[j : j + RESUME + 2]
        if min(len(x), len(y)) < 2:
            break
        again = np.argwhere((x[:-1, None] == y[None, :-1]) & (x[1:, None] == y[None, 1:]))
        if not len(again):
            break
        skip = again[again.max(1).argmin()].tolist()
        i, j, score = i + skip[0], j + skip[1], score + mismatch * max(skip)
        if score < best[0] + mismatch * RESUME:
            break
    return best[1:]


def _ends(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Pieces that a passage can be continued by, each worth less than the one before: words of each text, and equal words."""
    pieces, i, j = [], 0, 0
    for mismatch in (MISMATCH, -1):
        piece = _reach(a[i:], b[j:], mismatch)
        if piece[2]:
            pieces.append(piece)
            i, j = i + piece[0], j + piece[1]
    if min(len(a) - i, len(b) - j) > 1 and a[i + 1] == b[j + 1]:
        pieces.append((2, 2, 1))
    return pieces


def _equal_runs(a: np.ndarray, b: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """The runs of at least three equal words in a chain's stretches: (start, end, other start, other end)."""
    runs = []
    for start, end, other, _ in stretches.tolist():
        turns = np.flatnonzero(np.diff(a[start:end] == b[other : other + end - start], prepend=False, append=False)).reshape(-1, 2)
        turns = turns[turns[:, 1] - turns[:, 0] >= 3]
        runs.append(np.concatenate([turns + start, turns + other], 1))
    return np.concatenate(runs)


def align(a: np.ndarray, b: np.ndarray, stretches: np.ndarray, min_words: int, min_equal: float) -> list[tuple[int, int, int, int, int]]:
    """The passages along a chain of two texts' word hashes: (start, end, other start, other end, equal words).

    Between runs of equal words, all words that are equal in the same order
    count. Both ends are followed while equal words outweigh differing ones.
    Where the whole chain has too few equal words, its longest part with enough
    is taken, and then the longest ones beside it.
    """
    runs = _equal_runs(a, b, stretches)
    if not len(runs):
        return []
    equal = runs[:, 1] - runs[:, 0]
    between = np.array([0, *(_equal_in_order(a[p[1] : q[0]], b[p[3] : q[2]]) for p, q in zip(runs[:-1].tolist(), runs[1:].tolist()))])
    before, after = ([], [])
    start, other = runs[0, [0, 2]].tolist()
    for back, other_back, more in _ends(a[:start][::-1], b[:other][::-1]):
        before.insert(0, (start - back, start, other - other_back, other, more))
        start, other = start - back, other - other_back
    end, other_end = runs[-1, [1, 3]].tolist()
    for ahead, other_ahead, more in _ends(a[end:], b[other_end:]):
        after.append((end, end + ahead, other_end, other_end + other_ahead, more))
        end, other_end = end + ahead, other_end + other_ahead
    ends = [np.array(x, np.int64).reshape(-1, 5) for x in (before, after)]
    runs = np.concatenate([ends[0][:, :4], runs, ends[1][:, :4]])
    equal = np.concatenate([ends[0][:, 4], equal, ends[1][:, 4]])
    between = np.pad(between, (len(before), len(after)))
    so_far = np.cumsum(equal + between)

    found, parts = [], [(0, len(runs))]
    while parts:
        low, high = parts.pop()
        best = (0, 0, 0)
        for i in range(low, high):
            if runs[high - 1, 1] - runs[i, 0] <= best[0] or so_far[high - 1] - so_far[i] + equal[i] < min_equal * min_words:
                break
            longer = np.maximum(runs[i:high, 1] - runs[i, 0], runs[i:high, 3] - runs[i, 2])
            enough = np.flatnonzero(so_far[i:high] - so_far[i] + equal[i] >= min_equal * np.maximum(longer, min_words))
            if len(enough):
                best = max(best, (int(runs[i + enough[-1], 1] - runs[i, 0]), i, i + int(enough[-1])))
        length, i, j = best
        if length:
            start, end, other, other_end = int(runs[i, 0]), int(runs[j, 1]), int(runs[i, 2]), int(runs[j, 3])
            # A passage whose first or last word differs needs that word to be long enough.
            short = max(0, min_words - min(end - start, other_end - other))
            ahead = min(short, 1, len(a) - end, len(b) - other_end)
            back = min(short - ahead, 1, start, other)
            start, end, other, other_end = start - back, end + ahead, other - back, other_end + ahead
            count = int(so_far[j] - so_far[i] + equal[i])
            if min(end - start, other_end - other) >= min_words and count >= min_equal * max(end - start, other_end - other):
                found.append((start, end, other, other_end, count))
            parts += [(low, i), (j + 1, high)]
    return found


def _word_slices(documents: DataFrame, ranges: DataFrame) -> DataFrame:
    """The words of documents in a written table of ranges (doc_id, low, high): those columns, and 32-bit hashes of the words."""

    def cut(batches):
        for part in byte_slices(batches, 1, size=1 << 20):
            (_, data, bounds), = text_blocks([part], max_bytes=1 << 62)
            words = Words(data, bounds, PLAIN_WORDS, lower=True)
            hashes = (words.hashes() >> U64(32)).astype(np.uint32)
            rows = []
            for i, (doc_id, own) in enumerate(zip(part.column(0).to_pylist(), part.column(2).to_pylist(), strict=True)):
                text = hashes[words.first[i] : words.first[i + 1]]
                rows += [(doc_id, r["low"], r["high"], text[r["low"] : r["high"]].tobytes()) for r in own]
            for at in range(0, len(rows), 5000):
                columns = zip(*rows[at : at + 5000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "low", "high", "words"])

    wanted = ranges.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    return documents.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", "ranges").mapInArrow(cut, "doc_id long, low long, high long, words binary")


def _aligned(chains: DataFrame, documents: DataFrame, min_words: int, min_equal: float) -> DataFrame:
    """The passages along chains (doc_id, other_id, stretches), a row for each side.

    Only the words around a chain are brought together, never whole texts: a
    long text may share something with very many documents. The ranges are
    rounded, so that chains to one passage of a document ask for the same.
    """
    spark = documents.sparkSession
    path = fresh_work_path(spark, "chains")
    low = lambda first: F.greatest(F.floor((first - min_words) / ROUND) * ROUND, F.lit(0))
    high = lambda last: F.ceil((last + min_words) / ROUND) * ROUND
    ends = {"low": low(F.col("stretches")[0]), "high": high(F.element_at("stretches", -3)), "other_low": low(F.col("stretches")[2]), "other_high": high(F.element_at("stretches", -1))}
    chains.withColumns(ends).write.parquet(path)
    chains = spark.read.parquet(path)
    ranges = chains.select("doc_id", "low", "high").union(chains.select("other_id", "other_low", "other_high")).distinct()
    path = fresh_work_path(spark, "word-slices")
    _word_slices(documents, ranges).write.parquet(path)
    slices = spark.read.parquet(path)

    def aligned(batches):
        for batch in batches:
            rows = []
            for doc_id, other_id, stretches, low, other_low, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shift = np.array([low, low, other_low, other_low])
                found = align(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), np.array(stretches).reshape(-1, 4) - shift, min_words, min_equal)
                for start, end, other_start, other_end, equal in found:
                    own, other = (doc_id, start + low, end + low), (other_id, other_start + other_low, other_end + other_low)
                    rows += [(*own, *other, equal), (*other, *own, equal)]
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["doc_id", "start", "end", "other_id", "other_start", "other_end", "equal_words"]
    both = chains.join(slices, ["doc_id", "low", "high"]).join(slices.toDF("other_id", "other_low", "other_high", "other_words"), ["other_id", "other_low", "other_high"])
    both = both.select("doc_id", "other_id", "stretches", "low", "other_low", "words", "other_words")
    return both.mapInArrow(aligned, ", ".join(f"{n} long" for n in names))


def _copies(documents: DataFrame) -> DataFrame:
    """Documents whose whole text one of smaller id has too: (doc_id, other_id), as a written table."""
    spark = documents.sparkSession
    path = fresh_work_path(spark, "copies")
    key = [F.xxhash64("text").alias("a"), F.crc32(F.col("text").cast("binary")).alias("b"), F.octet_length("text").alias("c")]
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", *key)
    first = texts.groupBy("a", "b", "c").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last")).where("last > other_id")
    texts.join(first, ["a", "b", "c"]).where("doc_id > other_id").select("doc_id", "other_id").distinct().write.parquet(path)
    return spark.read.parquet(path)


def _word_counts(documents: DataFrame) -> DataFrame:
    """The number of words of each text: (doc_id, n). Null texts have none."""

    def count(batches):
        for batch, data, bounds in text_blocks(batches, max_bytes=4 << 20, max_rows=10_000):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(Words(data, bounds, PLAIN_WORDS).counts, pa.int64())], ["doc_id", "n"])

    return documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(count, "doc_id long, n long")


def _copied_passages(documents: DataFrame, copies: DataFrame, min_words: int) -> DataFrame:
    """Whole texts as passages of copies and their originals, a row for each side."""
    sized = copies.join(_word_counts(documents).distinct(), "doc_id").where(F.col("n") >= min_words)
    side = lambda own, other: F.struct(F.col(own).alias("doc_id"), F.lit(0).cast("long").alias("start"), F.col("n").alias("end"), F.col(other).alias("other_id"), F.lit(0).cast("long").alias("other_start"), F.col("n").alias("other_end"), F.col("n").alias("equal_words"))
    return sized.select(F.inline(F.array(side("doc_id", "other_id"), side("other_id", "doc_id"))))


def shared_passages(documents: DataFrame, min_words: int = 50, min_equal: float = 0.8) -> DataFrame:
    """Find passages that documents share, word for word or nearly so.

    Returns a row for each passage of a document and another that has it too:
    doc_id, start, end (words, end exclusive), other_id, other_start,
    other_end, equal_words. Words are runs of ASCII letters, digits and
    non-ASCII characters, without regard to the case of A to Z. Passages have
    ``min_words`` at least in both documents, and ``min_equal`` of the longer
    side's words are equal. Documents without such a passage have no row; so
    do null, empty and shorter texts, and rows without doc_id. Rows that share
    a doc_id are one document. Other columns are ignored, whatever their names.

    Documents with equal texts are matched with the one of smallest id only,
    as one passage, and that one stands for them in all other passages. An
    occurrence of a seed is matched with two documents at most, however many
    have it (see ``seed_matches``). So every document with a passage is
    reported with some that have it too, not with all of them, and work grows
    with the text.
    """
    copies = _copies(documents)
    passages = _copied_passages(documents, copies, min_words)
    single = documents.select("doc_id", "text").join(copies.select("doc_id"), "doc_id", "left_anti")
    matches = seed_matches(single, min_words, part_count(documents))

    def chained(table: pa.Table) -> pa.Table:
        matched = sorted_matches(table, min_words)
        return pa.Table.from_batches([_chain_pairs(np.stack([c.to_numpy().astype(np.int64) for c in matched.columns], 1), min_words // 3)])

    chains = matches.groupBy("target").applyInArrow(chained, CHAINS)
    return _aligned(chains, documents, min_words, min_equal).distinct().union(passages)
