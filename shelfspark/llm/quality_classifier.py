"""Quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.llm.words import WORDS_AND_MARKS, Words, sums, text_blocks

#: Weights of the model; n-grams share them by hash.
BUCKETS = 1 << 18
#: Feature values are shares of a text's n-grams times this, so that learning steps have a useful size.
SCALE = 30.0


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words, word pairs and echoes, and where each text's begin.

    Runs of punctuation count as words: decoration and menus show in them. An
    echo is a pair or triple whose last word equals its first, hashed without
    the word itself, so that stuttering text is alike whatever it repeats.
    """
    words = Words(data, bounds, WORDS_AND_MARKS)
    one = words.hashes()
    after = np.append(one[1:], np.uint64(0)) if len(one) else one
    last = words.first[1:][words.counts > 0] - 1
    after[last] = 7  # the text's end
    two = one * np.uint64(0x9E3779B97F4A7C15) + after
    echo = np.zeros(len(one), np.uint64)
    echo[2:][one[2:] == one[:-2]] = 2 << 46
    echo[1:][one[1:] == one[:-1]] = 1 << 46
    begin = words.first[:-1][words.counts > 0]
    echo[begin] = 0
    begin = words.first[:-1][words.counts > 1] + 1
    echo[begin] = np.where(one[begin] == one[begin - 1], np.uint64(1 << 46), np.uint64(0))
    grams = np.stack([one, two, echo], 1) >> np.uint64(46)
    return grams.astype(np.int64).ravel(), 3 * words.first


class FtrlLogistic:
    """Logistic regression fitted by follow-the-regularised-leader updates, one document at a time."""

    def __init__(self, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(BUCKETS + 1)
        self.n = np.zeros(BUCKETS + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, y: float) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def fit(sample: DataFrame, passes: int = 3, seed: int = 1) -> np.ndarray:
    """Fit on (doc_id, text, label) rows; returns the weights, the last one for the constant.

    The sample comes to the driver as sparse features, so the caller bounds
    its rows (see ``labelled_sample``). Repeatable: rows are ordered by id and
    shuffled by ``seed``. Without rows of both labels, scores equal 0.5.
    """

    def features(batches):
        for batch, data, bounds in text_blocks(batches):
            grams, begins = _ngrams(data, bounds)
            at, counts = zip(*(np.unique(grams[a:b], return_counts=True) for a, b in zip(begins, begins[1:])), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2).cast(pa.float64()), pa.array([x.astype(np.int32) for x in at], pa.list_(pa.int32())), pa.array([x.astype(np.int32) for x in counts], pa.list_(pa.int32()))],
                ["doc_id", "label", "at", "counts"],
            )

    rows = sample.mapInArrow(features, "doc_id long, label double, at array<int>, counts array<int>").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    label = rows["label"].to_numpy()
    model = FtrlLogistic()
    if len(set(label)) < 2:
        return np.zeros(BUCKETS + 1, np.float32)
    at, counts = rows["at"].combine_chunks(), rows["counts"].combine_chunks()
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(label)):
            here, n = at[i].values.to_numpy(), counts[i].values.to_numpy()
            model.learn(np.append(here, BUCKETS), np.append(n * (SCALE / max(n.sum(), 1)), 1.0), label[i])
    return model.weights().astype(np.float32)


def quality_scores(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score every whole text: (doc_id, score), score between 0 and 1, higher for better text.

    One row for each input row, repeated rows included. Null and empty texts
    have no n-grams and get the score of the constant alone. Other columns
    are ignored, whatever their names.
    """
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches):
        weights = model.value
        for batch, data, bounds in text_blocks(batches):
            grams, begins = _ngrams(data, bounds)
            dots = sums(weights[grams].astype(np.float64), begins) * SCALE / np.maximum(np.diff(begins), 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-(dots + weights[BUCKETS]))))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
