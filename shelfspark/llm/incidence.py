"""Sparse incidence matrices in compressed rows, and their products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfspark.llm.piece_encoder import gathered


def _begins(numbers: np.ndarray, size: int) -> np.ndarray:
    """Where the entries of each number from 0 to ``size`` begin once they are sorted."""
    return np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=size))])


@dataclass(frozen=True)
class Rows:
    """A sparse matrix of counts: row i has ``values[k]`` in ``columns[k]`` for k from begins[i] to begins[i + 1]."""

    begins: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def covering(cls, sizes: np.ndarray) -> Rows:
        """Row i covers the next ``sizes[i]`` columns, as tokens cover the bytes of a text."""
        begins = np.concatenate([[0], np.cumsum(sizes)])
        return cls(begins, np.arange(begins[-1]), np.ones(begins[-1], np.int64))

    @classmethod
    def members(cls, groups: np.ndarray) -> Rows:
        """Row i has a single 1, in column ``groups[i]``."""
        return cls(np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int64))

    def transposed(self, n_columns: int) -> Rows:
        rows = np.repeat(np.arange(len(self.begins) - 1), np.diff(self.begins))
        order = np.argsort(self.columns, kind="stable")
        return Rows(_begins(self.columns, n_columns), rows[order], self.values[order])

    def __matmul__(self, other: Rows) -> Rows:
        """Gustavson's product: row i is the sum of the other's rows k, times this one's (i, k), and so needs no other row."""
        counts = np.diff(other.begins)[self.columns]
        at = gathered(other.begins[self.columns], counts)
        rows = np.repeat(np.repeat(np.arange(len(self.begins) - 1), np.diff(self.begins)), counts)
        columns, values = other.columns[at], np.repeat(self.values, counts) * other.values[at]
        width = int(columns.max(initial=0)) + 1
        keys = rows * width + columns
        if len(keys) and (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys, kind="stable")
            keys, values = keys[order], values[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        summed = np.add.reduceat(values, first) if len(first) else values
        rows, columns = np.divmod(keys[first], width)
        return Rows(_begins(rows, len(self.begins) - 1), columns, summed)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of each entry."""
        return np.repeat(np.arange(len(self.begins) - 1), np.diff(self.begins)), self.columns
