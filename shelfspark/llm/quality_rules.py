"""Quality rules: gradient-boosted trees over statistics of each document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.llm.words import SPACED_WORDS, U64, Words, byte_classes, distinct_in_texts, shingles, span_hashes, sums, text_blocks

SYMBOLS = b"#*$%&|<>"
LINES = np.ones(256, np.uint8)
LINES[10] = 0
_CONTINUED = np.arange(256) & 0xC0 == 0x80
_KINDS = {
    "symbols": byte_classes(SYMBOLS) > 0,
    "upper": byte_classes(bytes(range(65, 91))) > 0,
    "digits": byte_classes(b"0123456789") > 0,
    "marks": byte_classes(bytes(c for c in range(33, 127) if not chr(c).isalnum())) > 0,
}

#: What the trees see, and the direction in which the verdict may move as a value grows (0: either).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "echo_share": -1,
    "upper_share": 0,
    "digit_share": 0,
    "mark_share": 0,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _duplicated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def statistics(data: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Exact counts of each text of a block, and the feature matrix made of them."""
    words = Words(data, bounds, SPACED_WORDS)
    hashes, texts = words.hashes(), words.texts()
    chars = np.concatenate([[0], np.cumsum(~_CONTINUED[data])])
    n = {"n_words": words.counts.astype(np.int64), "word_chars": sums(chars[words.ends] - chars[words.starts], words.first)}
    kinds = {k: sums(table[data].astype(np.int64), bounds) for k, table in _KINDS.items()}
    n["n_symbols"] = kinds["symbols"]

    lines = Words(data, bounds, LINES)
    visible = np.concatenate([[0], np.cumsum(SPACED_WORDS[data], dtype=np.int64)])
    full = visible[lines.ends] > visible[lines.starts]
    begins = np.concatenate([[0], np.cumsum(full)])[lines.first]
    _, distinct = distinct_in_texts(span_hashes(data, lines.starts[full], lines.ends[full]), begins)
    n["n_dup_lines"] = np.diff(begins) - np.diff(distinct)

    windows, first = shingles(hashes, words.first, 3)
    owner = np.repeat(np.arange(len(words.counts)), np.diff(first))
    again = np.flatnonzero(_duplicated((owner.astype(U64) << U64(54)) | (windows >> U64(10))))
    again += (words.first[:-1] - first[:-1])[owner[again]]
    repeated = np.zeros(len(hashes) + 2, bool)
    for k in range(3):
        repeated[again + k] = True
    n["n_repeat_words"] = sums(repeated[: len(hashes)].astype(np.int64), words.first)

    echo = np.zeros(len(hashes), np.int64)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    per_word, per_byte = np.maximum(n["n_words"], 1), np.maximum(np.diff(bounds), 1)
    x = [
        np.log1p(n["n_words"]),
        n["word_chars"] / per_word,
        n["n_symbols"] / per_byte,
        n["n_dup_lines"] / np.maximum(np.diff(begins), 1),
        n["n_repeat_words"] / per_word,
        sums(echo, words.first) / per_word,
        kinds["upper"] / per_byte,
        kinds["digits"] / per_byte,
        kinds["marks"] / per_byte,
    ]
    return n, np.stack(x, 1)


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays (tree, node); node k has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of each row; all rows walk down one tree at a time."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > limit[at])
            total += value[at]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, l2: float = 5.0, bins: int = 64) -> Trees:
    """Boost trees on the logistic loss, with splits between value bins.

    A feature with direction -1 (or 1) only gets splits whose right side is
    not above (not below) the left; both sides' later values are held on
    their side of the middle, so the whole model is monotonic in it.
    """
    size = 2 ** (depth + 1) - 1
    feature, limit, value = np.zeros((trees, size), np.int64), np.full((trees, size), np.inf), np.zeros((trees, size))
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    if len(set(y)) < 2:
        return Trees(feature, limit, value, depth, start)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)], 1)
    margin = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = p - y, p * (1 - p)
        rows = {0: np.arange(len(y))}
        hold = {0: (-np.inf, np.inf)}
        for node in range(size):
            if node not in rows:
                continue
            here, (low, high) = rows[node], hold[node]
            value[t, node] = np.clip(-g[here].sum() / (h[here].sum() + l2), low, high)
            best = (1e-6, None)
            for f, c in enumerate(cuts) if node < size // 2 and len(here) else ():
                left_g, left_h = (np.cumsum(np.bincount(binned[here, f], v[here], len(c) + 1))[:-1] for v in (g, h))
                right_g, right_h = g[here].sum() - left_g, h[here].sum() - left_h
                left, right = (np.clip(-a / (b + l2), low, high) for a, b in ((left_g, left_h), (right_g, right_h)))
                cost = lambda a, b, w: a * w + 0.5 * (b + l2) * w * w
                gain = cost(g[here].sum(), h[here].sum(), value[t, node]) - cost(left_g, left_h, left) - cost(right_g, right_h, right)
                gain[monotone[f] * (right - left) < 0] = -np.inf
                if len(c) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, left[k], right[k]))
            if best[1]:
                f, k, left, right = best[1]
                feature[t, node], limit[t, node] = f, cuts[f][k]
                goes = binned[here, f] <= k
                rows[2 * node + 1], rows[2 * node + 2] = here[goes], here[~goes]
                middle = (left + right) / 2
                sides = [(low, middle), (middle, high)]
                hold[2 * node + 1], hold[2 * node + 2] = sides if monotone[f] > 0 else sides[::-1] if monotone[f] < 0 else [(low, high)] * 2
            elif node < size // 2:
                rows[2 * node + 1], hold[2 * node + 1] = here, (low, high)  # all rows go left, as the limit is infinite
        value[t] *= rate
        value[t, : size // 2] = 0
        margin += Trees(feature[t : t + 1], limit[t : t + 1], value[t : t + 1], depth, 0.0).margins(x)
    return Trees(feature, limit, value, depth, start)


def fit(sample: DataFrame) -> Trees:
    """Fit the trees on (doc_id, text, label) rows, label 1 for text worth keeping.

    Only the features come to the driver; the caller bounds the rows (see
    ``labelled_sample``). With a single label, every verdict follows it.
    """

    def features(batches):
        for batch, data, bounds in text_blocks(batches):
            _, x = statistics(data, bounds)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2).cast(pa.float64()), pa.array(list(x), pa.list_(pa.float64()))], ["doc_id", "label", "x"])

    rows = sample.mapInArrow(features, "doc_id long, label double, x array<double>").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit_trees(x, rows["label"].to_numpy(), list(FEATURES.values()))


def quality_verdicts(documents: DataFrame, trees: Trees, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Count, judge and score every whole text; one row for each input row.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too few words, or too large a share of them
    in repeated three-word windows), score (the trees' probability) and kept
    (not base_failed and a score of at least one half). Null and empty texts
    have no words and fail. Other columns are ignored, whatever their names.
    """
    model = documents.sparkSession.sparkContext.broadcast(trees)

    def judge(batches):
        for batch, data, bounds in text_blocks(batches):
            n, x = statistics(data, bounds)
            failed = (n["n_words"] < min_words) | (n["n_repeat_words"] > max_repeated * n["n_words"])
            score = 1 / (1 + np.exp(-model.value.margins(x)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(n[k]) for k in COUNTS), pa.array(failed), pa.array(score), pa.array(~failed & (score >= 0.5))],
                ["doc_id", *COUNTS, "base_failed", "score", "kept"],
            )

    schema = f"doc_id long, {', '.join(f'{k} long' for k in COUNTS)}, base_failed boolean, score double, kept boolean"
    return documents.select("doc_id", "text").mapInArrow(judge, schema)
