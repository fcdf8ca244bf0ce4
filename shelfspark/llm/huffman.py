"""Canonical, length-limited Huffman codes over integer ids, on NumPy arrays."""

from __future__ import annotations

import numpy as np

#: Ids between two bit-offset checkpoints of a coded text.
STRIDE = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code length of each id for its count, at most ``limit`` bits; 0 for ids that never occur.

    Package-merge: for each bit, the ids are merged with pairs of what the bit
    before gave; the cheapest 2n - 2 of the last round fix all lengths.
    """
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    n = len(used)
    if n <= 1:
        lengths[used] = 1
        return lengths
    if n > 2**limit:
        raise ValueError(f"{n} ids need codes of more than {limit} bits")
    own = counts[used].astype(np.float64)
    pairs = own[:0]
    single = []
    for _ in range(limit):
        row = np.concatenate([own, pairs])
        order = np.argsort(row, kind="stable")
        single.append(np.flatnonzero(order < n))
        pairs = row[order][: len(row) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * n - 2
    for places in reversed(single):
        ids = int(np.searchsorted(places, take))
        lengths[used[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.limit = int(self.lengths.max(initial=1))
        self.used = np.flatnonzero(self.lengths)
        self.used = self.used[np.argsort(self.lengths[self.used], kind="stable")]
        width = np.int64(1) << (self.limit - self.lengths[self.used])
        starts = np.cumsum(width) - width
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[self.used] = starts >> (self.limit - self.lengths[self.used])
        self._widths = width

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """For each value of the next ``limit`` bits: the id they begin with, and its code's length."""
        ids = np.zeros(1 << self.limit, np.int32)
        ids[: self._widths.sum()] = np.repeat(self.used, self._widths)
        return ids, np.where(np.arange(len(ids)) < self._widths.sum(), self.lengths[ids], 1).astype(np.uint8)

    def encode(self, ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code texts ``ids[begins[i]:begins[i + 1]]``, each from a new byte.

        Returns the bytes, where each text's begin, the bits of each stretch of
        ``STRIDE`` ids, and where each text's stretches begin.
        """
        length = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        size = (np.diff(ends[begins]) + 7) // 8
        firsts = np.concatenate([[0], np.cumsum(size)])
        at = ends[:-1] + np.repeat(8 * firsts[:-1] - ends[begins[:-1]], np.diff(begins))
        out = np.zeros(firsts[-1] + 4, np.uint8)
        if len(ids):
            byte = at >> 3
            value = self.codes[ids] << (32 - (at & 7) - length)
            new = np.flatnonzero(np.concatenate([[True], byte[1:] != byte[:-1]]))
            value, byte = np.add.reduceat(value, new), byte[new]
            for k in range(4):
                out[byte + k] |= ((value >> (24 - 8 * k)) & 255).astype(np.uint8)
        counts = np.diff(begins)
        stretches = np.concatenate([[0], np.cumsum(-(-counts // STRIDE))])
        number = np.arange(stretches[-1]) - np.repeat(stretches[:-1], np.diff(stretches))
        first = np.repeat(begins[:-1], np.diff(stretches)) + STRIDE * number
        last = np.minimum(first + STRIDE, np.repeat(begins[1:], np.diff(stretches)))
        return out[:-4], firsts, (ends[last] - ends[first]).astype(np.uint16), stretches


def decode(payload: np.ndarray, counts: np.ndarray, bits: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of a block of texts with ``counts`` ids each, laid out by ``Code.encode``.

    All stretches advance together, one id at a step, so a step is a few
    array look-ups for thousands of stretches.
    """
    symbols, lengths = table
    limit = len(symbols).bit_length() - 1
    stretches = -(-counts // STRIDE)
    ends = np.concatenate([[0], np.cumsum(bits.astype(np.int64))])
    by_text = np.concatenate([[0], np.cumsum(stretches)])
    sizes = (np.diff(ends[by_text]) + 7) // 8
    at = ends[:-1] + np.repeat(8 * (np.cumsum(sizes) - sizes) - ends[by_text[:-1]], stretches)
    number = np.arange(len(at)) - np.repeat(by_text[:-1], stretches)
    left = np.minimum(np.repeat(counts, stretches) - STRIDE * number, STRIDE)
    to = np.repeat(np.cumsum(counts) - counts, stretches) + STRIDE * number
    padded = np.concatenate([payload, np.zeros(4, np.uint8)]).astype(np.uint32)
    windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    out = np.zeros(int(counts.sum()), np.uint32)
    order = np.argsort(-left, kind="stable")
    at, to, left = at[order], to[order], left[order]
    for step in range(int(left.max(initial=0))):
        live = np.searchsorted(-left, -step)  # stretches with more than ``step`` ids stand first
        here = at[:live]
        key = (windows[here >> 3] << (here & 7).astype(np.uint32)) >> np.uint32(32 - limit)
        out[to[:live] + step] = symbols[key]
        at[:live] += lengths[key]
    return out
