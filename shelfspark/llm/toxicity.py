"""Toxicity: a small bidirectional gated recurrent network over all windows of a text."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.llm.words import PLAIN_WORDS, U64, Words, span_hashes, text_blocks

#: Words in a window, and from the start of one window to the next.
WINDOW, STEP = 24, 12
#: Sizes of the input of a word, and of the state of each direction.
INPUT, STATE = 12, 8
#: Lengths in bytes of the word beginnings that are inputs beside the word; its last four bytes are one too.
BEGINNINGS = (4, 5, 6, 7)
#: Words and pieces with a vector are in at least so many documents of the sample.
MIN_DOCUMENTS = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _units(words: Words) -> np.ndarray:
    """Hashes of each word and of its beginnings and end, one row a word; 0 where the word is too short."""
    sizes = [None, *BEGINNINGS, -4]
    starts = np.stack([words.starts if n is None or n > 0 else np.maximum(words.ends + n, words.starts) for n in sizes], 1)
    ends = np.stack([words.ends if n is None or n < 0 else np.minimum(words.starts + n, words.ends) for n in sizes], 1)
    hashes = span_hashes(words.data, starts, ends) ^ (np.arange(len(sizes), dtype=U64) * U64(0x9E3779B97F4A7C15))
    return np.where((ends - starts < (words.ends - words.starts)[:, None]) | (np.arange(len(sizes)) == 0), hashes, U64(0))


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows (-1: none), one window at least for a text, and the text of each."""
    counts = np.diff(first)
    number = np.maximum(-(-(counts - (WINDOW - STEP)) // STEP), 1)
    text = np.repeat(np.arange(len(counts)), number)
    start = STEP * (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number))
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < counts[text][:, None], at + first[text][:, None], -1), text


def _recur(inputs: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """Run the gated unit over ``inputs`` (time, window, 3 x state); returns all states, and what ``_unwind`` needs."""
    h = np.zeros((inputs.shape[1], STATE), np.float32)
    states, kept = np.empty((*inputs.shape[:2], STATE), np.float32), []
    for t, x in enumerate(inputs):
        own = h @ u
        gates = _sigmoid(x[:, : 2 * STATE] + own[:, : 2 * STATE])
        z, r = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(x[:, 2 * STATE :] + r * own[:, 2 * STATE :])
        kept.append((h, z, r, new, own[:, 2 * STATE :]))
        h = new + z * (h - new)
        states[t] = h
    return states, kept


def _unwind(slopes: np.ndarray, kept: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the inputs and of ``u``, from the slopes of the states."""
    to_inputs, to_u, later = np.empty((*slopes.shape[:2], 3 * STATE), np.float32), np.zeros_like(u), 0.0
    for t in range(len(kept) - 1, -1, -1):
        h, z, r, new, own = kept[t]
        up = slopes[t] + later
        d_new = up * (1 - z) * (1 - new * new)
        d_z, d_r = up * (h - new) * z * (1 - z), d_new * own * r * (1 - r)
        to_inputs[t] = np.concatenate([d_z, d_r, d_new], 1)
        d_own = np.concatenate([d_z, d_r, d_new * r], 1)
        to_u += h.T @ d_own
        later = up * z + d_own @ u.T
    return to_inputs, to_u


@dataclass
class Network:
    """Weights by name, and the hashes of the words with vectors of their own, in order."""

    vocabulary: np.ndarray
    weights: dict[str, np.ndarray]
    _slots: np.ndarray | None = field(default=None, repr=False)

    def unit_ids(self, units: np.ndarray) -> np.ndarray:
        """The number of each unit's vector; that of the last one, which stays zero, for other units."""
        if self._slots is None:
            self._slots = np.full(1 << 20, len(self.vocabulary), np.int32)
            self._slots[(self.vocabulary >> U64(44)).astype(np.int64)] = np.arange(len(self.vocabulary))
        ids = self._slots[(units >> U64(44)).astype(np.int64)]
        return np.where(np.append(self.vocabulary, U64(0))[ids] == units, ids, len(self.vocabulary))

    def inputs(self, ids: np.ndarray) -> np.ndarray:
        """The sum of each word's unit vectors, and a last row for no word."""
        out = np.zeros((len(ids) + 1, INPUT), np.float32)
        for column in ids.T:
            out[:-1] += self.weights["unit"][column]
        return out

    def gate_inputs(self, x: np.ndarray) -> list[np.ndarray]:
        """What each word vector adds to the gates of either direction."""
        return [x @ self.weights[f"in_{side}"] + self.weights[f"bias_{side}"] for side in ("forth", "back")]

    def forward(self, inputs: list[np.ndarray], at: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The logit of each window ``at`` of words with these gate inputs."""
        w = self.weights
        sides = [_recur(own[order], w[f"state_{side}"]) for own, order, side in zip(inputs, (at.T, at.T[::-1]), ("forth", "back"), strict=True)]
        states = np.concatenate([sides[0][0], sides[1][0][::-1]], 2)
        there = at.T >= 0
        weight = np.where(there, np.exp(np.clip(states @ w["attention"], -20, 20)), 0)
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = (weight[:, :, None] * states).sum(0)
        return pooled @ w["out"] + w["constant"][0], (sides, states, weight, pooled)

    def logits(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The logits of windows in text order; only the words of a few thousand windows are in memory at once."""
        out = []
        for part in np.array_split(at, -(-len(at) // 4096)):
            there = part >= 0
            begin, end = (part[there].min(), part.max() + 1) if there.any() else (0, 0)
            out.append(self.forward(self.gate_inputs(self.inputs(ids[begin:end])), np.where(there, part - begin, -1))[0])
        return np.concatenate(out)

    def backward(self, x: np.ndarray, at: np.ndarray, run: tuple, slope: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the weights behind the word vectors, and of the vectors, from the slopes of the logits.

        Here each row of ``x`` but the last stands in one window only.
        """
        w, (sides, states, weight, pooled) = self.weights, run
        to_pooled = slope[:, None] * w["out"]
        toward = (states * to_pooled).sum(2)
        to_score = weight * (toward - (weight * toward).sum(0))
        to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * w["attention"]
        out = {"out": pooled.T @ slope, "constant": np.array([slope.sum()]), "attention": np.einsum("tb,tbs->s", to_score, states)}
        to_x = np.zeros_like(x)
        for side, order, flip, part in (("forth", at.T, 1, to_states[:, :, :STATE]), ("back", at.T[::-1], -1, to_states[:, :, STATE:])):
            to_in, out[f"state_{side}"] = _unwind(part[::flip], sides[flip < 0][1], w[f"state_{side}"])
            flat = np.zeros((len(x), 3 * STATE), np.float32)
            flat[order.ravel()] = to_in.reshape(-1, 3 * STATE)
            flat[-1] = 0
            out[f"in_{side}"], out[f"bias_{side}"] = x.T @ flat, to_in.sum((0, 1))
            to_x += flat @ w[f"in_{side}"].T
        return out, to_x


def _odds(ids: np.ndarray, owner: np.ndarray, label: np.ndarray, size: int) -> np.ndarray:
    """How much likelier each unit is in documents with label 1, to find their telling windows at first."""
    yes, no = np.zeros(size), np.zeros(size)
    for column in ids.T:
        pairs = np.unique(column.astype(np.int64) * len(label) + owner)
        unit, toxic = pairs // len(label), label[pairs % len(label)] > 0
        yes += np.bincount(unit[toxic], minlength=size)
        no += np.bincount(unit[~toxic], minlength=size)
    odds = np.log((yes + 0.5) / (label.sum() + 1)) - np.log((no + 0.5) / (len(label) - label.sum() + 1))
    odds[-1] = 0
    return odds


def fit(sample: DataFrame, rounds: int = 8, batch: int = 256, rate: float = 0.08, seed: int = 4) -> Network:
    """Train on (doc_id, text, label) rows, label 1 for toxic text; the caller bounds the rows.

    A toxic document need not be toxic throughout: it counts through its most
    telling window, as the network saw it after round 1, 2, 4, ... (at first, as
    word odds do). Other documents count through their most telling window and one
    at random. Repeatable. Without both labels, every score equals one half.
    """
    rows = sample.select("doc_id", "text", "label").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    label = rows["label"].cast(pa.float64()).to_numpy()
    random = np.random.default_rng(seed)
    units, counts = [np.zeros((0, len(BEGINNINGS) + 2), U64)], [np.zeros(0, np.int64)]
    for _, data, bounds in text_blocks(rows.combine_chunks().to_batches()):
        words = Words(data, bounds, PLAIN_WORDS, lower=True)
        units.append(_units(words))
        counts.append(words.counts)
    units, counts = np.concatenate(units), np.concatenate(counts)
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
    seen = []
    for column in units.T:
        kinds, number = np.unique(column, return_inverse=True)
        documents = np.bincount(np.unique(number * len(counts) + owner) // max(len(counts), 1), minlength=len(kinds))
        seen.append(kinds[(documents >= MIN_DOCUMENTS) & (kinds > 0)])
    vocabulary = np.unique(np.concatenate(seen))
    shape = {"unit": (len(vocabulary) + 1, INPUT), "attention": (2 * STATE,), "out": (2 * STATE,), "constant": (1,)}
    shape |= {f"{k}_{side}": s for side in ("forth", "back") for k, s in (("in", (INPUT, 3 * STATE)), ("bias", (3 * STATE,)), ("state", (STATE, 3 * STATE)))}
    size = {"unit": 0.05, "constant": 0.0}
    weights = {k: random.normal(0, size.get(k, 0.3), s).astype(np.float32) for k, s in shape.items()}
    weights["unit"][-1] = 0
    model = Network(vocabulary, weights)
    if len(set(label)) < 2:
        weights["out"][:] = 0
        return model

    ids = np.stack([model.unit_ids(column).astype(np.int32) for column in units.T], 1)
    del units, column, number, kinds
    at, text = _windows(first)
    edge = np.searchsorted(text, np.arange(len(label) + 1))
    odds = _odds(ids, owner, label, len(vocabulary) + 1)
    telling = np.append(np.maximum.reduce([odds[column] for column in ids.T]), 0)[at].max(1)
    past = {k: np.full_like(w, 1e-4) for k, w in weights.items()}
    for number in range(1, rounds + 1):
        best = np.lexsort([telling, text])[edge[1:] - 1]
        chosen = np.concatenate([best, random.integers(edge[:-1], edge[1:])[label == 0]])
        for part in np.array_split(random.permutation(chosen), -(-len(chosen) // batch)):
            there = at[part] >= 0
            own = ids[at[part][there]]
            own = np.where(random.random(own.shape) < 0.3, len(vocabulary), own)  # learn not to lean on one unit
            place = np.where(there, np.cumsum(there).reshape(there.shape) - 1, -1)
            x = model.inputs(own)
            logit, run = model.forward(model.gate_inputs(x), place)
            slopes, to_x = model.backward(x, place, run, ((_sigmoid(logit) - label[text[part]]) / len(part)).astype(np.float32))
            order = np.argsort(own, None, kind="stable")
            begin = np.flatnonzero(np.diff(own.ravel()[order], prepend=-1))
            touched = own.ravel()[order][begin]
            slopes["unit"] = np.add.reduceat(to_x[order // own.shape[1]], begin)
            for k, slope in slopes.items():
                where = touched[touched < len(vocabulary)] if k == "unit" else slice(None)
                slope = slope[touched < len(vocabulary)] if k == "unit" else slope
                past[k][where] += slope * slope
                weights[k][where] -= (rate * slope / np.sqrt(past[k][where])).astype(np.float32)
        if number < rounds and number & (number - 1) == 0:
            telling = model.logits(ids, at)
    return model


def toxicity_scores(documents: DataFrame, model: Network) -> DataFrame:
    """Score every whole text: (doc_id, score), between 0 and 1, higher for toxic text.

    One row for each input row. A text's score is that of its worst window;
    windows overlap by half, so that no phrase is always cut. Null and empty
    texts get the score of a window without words. Other columns are ignored,
    whatever their names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        for batch, data, bounds in text_blocks(batches, max_bytes=1 << 19):
            words = Words(data, bounds, PLAIN_WORDS, lower=True)
            x = model.gate_inputs(model.inputs(model.unit_ids(_units(words))))
            at, text = _windows(words.first)
            logits = np.concatenate([model.forward(x, part)[0] for part in np.array_split(at, -(-len(at) // 4096))])
            worst = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_sigmoid(worst.astype(np.float64)))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
