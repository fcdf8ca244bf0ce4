"""Benchmark decontamination: one automaton over all test items scans each text once."""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.words import PLAIN_WORDS, Words, sums, text_blocks


def _normalised(words: Words) -> tuple[str, np.ndarray]:
    """The texts' lower-cased words, a space on either side of each, a zero between texts; and where each word ends in it."""
    owner = words.texts()
    lengths = words.ends - words.starts
    end = np.cumsum(lengths) + np.arange(1, len(lengths) + 1) + 2 * owner
    size = int(lengths.sum()) + len(lengths) + 1 + 2 * len(words.counts)
    out = np.full(size, 32, np.uint8)
    letters = PLAIN_WORDS[words.data] == 1
    out[np.arange(int(lengths.sum())) + np.repeat(np.arange(1, len(lengths) + 1) + 2 * owner, lengths)] = words.data[letters]
    between = np.concatenate([[0], np.cumsum(lengths)])[words.first[1:-1]] + words.first[1:-1] + 2 * np.arange(len(words.counts) - 1) + 1
    out[between] = 0
    return out.tobytes().decode("latin-1"), end


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """An automaton whose patterns are the items' windows, each with its word count and the items that have it."""
    owners = defaultdict(set)
    for item_id, text in items:
        data = np.frombuffer(text.encode(), np.uint8)
        words = Words(data, np.array([0, len(data)]), PLAIN_WORDS, lower=True)
        own = [words.data[a:b].tobytes().decode("latin-1") for a, b in zip(words.starts, words.ends, strict=True)]
        for i in range(max(len(own) - window + 1, min(len(own), 1))):
            owners[tuple(own[i : i + window])].add(item_id)
    automaton = ahocorasick.Automaton()
    for own, ids in owners.items():
        automaton.add_word(f" {' '.join(own)} ", (len(own), tuple(ids)))
    if owners:
        automaton.make_automaton()
    return automaton


def _stretches(hit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of hit words that stay within a text: first words, last words, and where each text's runs begin."""
    before = np.concatenate([[False], hit])
    before[first[:-1]] = False
    begins = np.flatnonzero(hit & ~before[:-1])
    after = np.concatenate([hit, [False]])
    after[first[1:]] = False
    ends = np.flatnonzero(hit & ~after[1:])
    return begins, ends, np.searchsorted(begins, first)


def _spans(starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    pairs = pa.StructArray.from_arrays([pa.array(starts.astype(np.int64)), pa.array(ends.astype(np.int64))], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pairs)


def _scanner(model, last: bool):
    """Scan with one automaton. Hits of earlier ones arrive as word ranges, and leave so unless this is the last."""

    def scan(batches):
        for batch, data, bounds in text_blocks(batches):
            words = Words(data, bounds, PLAIN_WORDS, lower=True)
            text, word_ends = _normalised(words)
            found = list(model.value.iter(text)) if len(model.value) else []
            change = np.zeros(len(word_ends) + 1, np.int64)
            items = [set(x) for x in batch.column(2).to_pylist()]
            if found:
                final = np.searchsorted(word_ends, [at for at, _ in found])
                np.add.at(change, final - [n for _, (n, _) in found] + 1, 1)
                np.add.at(change, final + 1, -1)
                for i, (_, (_, ids)) in zip(np.searchsorted(words.first, final, "right") - 1, found, strict=True):
                    items[i].update(ids)
            for i, earlier in enumerate(batch.column(3).to_pylist()):
                for span in earlier:
                    change[words.first[i] + span["start"]] += 1
                    change[words.first[i] + span["end"]] -= 1
            hit = np.cumsum(change)[:-1] > 0
            begins, ends, first = _stretches(hit, words.first)
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
            ids = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
            if last:
                chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                spans = _spans(*(chars[x] - chars[bounds[owner]] for x in (words.starts[begins], words.ends[ends])), first)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.counts.astype(np.int64)), pa.array(sums(hit.astype(np.int64), words.first)), ids, spans], ["doc_id", "n_words", "n_hit", "items", "spans"])
            else:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ids, _spans(begins - words.first[owner], ends + 1 - words.first[owner], first)], ["doc_id", "text", "items", "spans"])

    return scan


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 32 << 20) -> DataFrame:
    """Find benchmark items in every whole text: (doc_id, n_words, n_hit, items, spans), one row for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, without
    regard to the case of A to Z. A text word is hit if it lies in any
    occurrence of ``window`` consecutive words of an item, or of a whole
    shorter item. ``items`` lists the ids with occurrences, ``spans`` the
    stretches of hit words in the original text (code points, end exclusive).
    Null and empty texts have no words; items without id or text are left out.
    Other columns are ignored, whatever their names.

    The benchmark's size is measured first. Up to ``part_bytes`` of text, all
    of it is one automaton. A larger one is split into parts of about that
    size, each with an automaton that the texts pass in turn, so that no
    single broadcast grows with the benchmark.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    spans = "array<struct<start: long, end: long>>"
    rows = documents.select("doc_id", "text", F.array().cast("array<string>").alias("items"), F.array().cast(spans).alias("spans"))
    for number in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).collect()
        model = documents.sparkSession.sparkContext.broadcast(build_automaton(sorted(map(tuple, own)), window))
        last = number + 1 == parts
        rows = rows.mapInArrow(_scanner(model, last), f"doc_id long, {'n_words long, n_hit long' if last else 'text string'}, items array<string>, spans {spans}")
    return rows
