"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

Python string work per word would dominate every text operator. Here the
bytes of a block of texts are classified, cut into words and hashed with a
handful of array operations, so the cost is a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
U64 = np.uint64
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def byte_classes(*groups: bytes, rest: int = 0) -> np.ndarray:
    """A class for each byte value: 1 for the first group, 2 for the second, ..., ``rest`` for others."""
    table = np.full(256, rest, np.uint8)
    for number, group in enumerate(groups, 1):
        table[list(group)] = number
    return table


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = np.ones(256, np.uint8)
SPACED_WORDS[list(WHITE_SPACE)] = 0
#: Words are runs of ASCII letters, digits and non-ASCII characters.
PLAIN_WORDS = byte_classes(bytes(c for c in range(256) if c >= 128 or chr(c).isalnum()))
#: The same words, and runs of punctuation as words of their own.
WORDS_AND_MARKS = np.where(PLAIN_WORDS == 1, 1, np.where(SPACED_WORDS == 1, 2, 0)).astype(np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_blocks(batches, column: str = "text", max_bytes: int = 1 << 20, max_rows: int = 1000) -> Iterator[tuple]:
    """Cut Arrow batches into blocks of about ``max_bytes`` of text.

    Yields (batch slice, bytes, bounds): text i of the slice is
    ``bytes[bounds[i]:bounds[i + 1]]``. Null texts count as empty. A longer
    text is a block of its own and is never cut.
    """
    for batch in batches:
        text = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
        _, offsets, values = text.buffers()
        ends = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
        data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
        i = 0
        while i < len(text):
            j = int(np.searchsorted(ends, ends[i] + max_bytes, "right")) - 1
            j = min(max(j, i + 1), i + max_rows, len(text))
            yield batch.slice(i, j - i), data[ends[i] : ends[j]], ends[i : j + 1] - ends[i]
            i = j


def byte_slices(batches, *columns: int, size: int = 4 << 20, max_rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice's text or binary ``columns`` have about ``size`` bytes; one row at least."""
    for batch in batches:
        lengths = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
        ends, i = np.concatenate([[0], np.cumsum(lengths)]), 0
        while i < batch.num_rows:
            j = max(int(np.searchsorted(ends, ends[i] + size, "right")) - 1, i + 1)
            yield batch.slice(i, min(j - i, max_rows))
            i += min(j - i, max_rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits, in place."""
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(29)
    x *= U64(0xA0761D6478BD642F)
    x ^= x >> U64(32)
    return x


def _grown(name: str, step: int, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        powers = np.full(max(size, 1 << 21), step, U64)
        powers[0] = 1
        _powers[name] = np.multiply.accumulate(powers)
    return _powers[name][:size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each span; equal bytes hash alike anywhere."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE_VALUES[data] * _grown("up", _STEP, len(data)), out=sums[1:])
    own = (sums[ends] - sums[starts]) * _grown("down", _STEP_INVERSE, len(data) + 1)[starts]
    return mix(own)


class Words:
    """The words of a block of texts: byte spans, hashes, and where each text's words begin."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, classes: np.ndarray = SPACED_WORDS, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.bounds = bounds
        kinds = classes[data]
        size = len(kinds)
        before, after = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        if size:
            before[1:], after[:-1] = kinds[:-1], kinds[1:]
            before[bounds[:-1][bounds[:-1] < size]] = 0
            after[bounds[1:][bounds[1:] > 0] - 1] = 0
        self.starts = np.flatnonzero((kinds > 0) & (kinds != before))
        self.ends = np.flatnonzero((kinds > 0) & (kinds != after)) + 1
        #: Words of text i are those from first[i] to first[i + 1].
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words, and where each text's runs begin.

    A text with words but fewer than ``size`` gives one run: all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(U64)
    padded = np.concatenate([hashes, np.zeros(size, U64)])
    for k in range(size):
        out = np.where(length > k, out * U64(_STEP) + padded[at + k], out)
    return mix(out), begins


def distinct_in_texts(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, cut to 54 bits, and where each text's begin.

    For blocks of at most 1,000 texts: the text's number takes the upper 10 bits while sorting.
    """
    keys = (np.repeat(np.arange(len(begins) - 1, dtype=U64), np.diff(begins)) << U64(54)) | (values >> U64(10))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    first = np.searchsorted(keys, np.arange(len(begins), dtype=U64) << U64(54))
    return keys & U64(2**54 - 1), first


def sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The sum of ``values[begins[i]:begins[i + 1]]`` for each i; 0 for empty ranges."""
    if not len(values):
        return np.zeros(len(begins) - 1, values.dtype)
    out = np.add.reduceat(values, np.minimum(begins[:-1], len(values) - 1))
    out[begins[1:] == begins[:-1]] = 0
    return out
