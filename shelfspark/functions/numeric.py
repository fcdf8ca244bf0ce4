"""Rounding and geometry expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even_2(c) -> Column:
    """Two decimals, rounding halves of ``x * 100`` to even: 1.015 -> 1.01,
    2.675 -> 2.68. A negative zero comes out as 0."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def rounded_index(c, decimals: int) -> Column:
    """An index rounded for comparison and ranking."""
    return F.round(_col(c), decimals)


def spoke_angle(rank, n) -> Column:
    """Angle of spoke ``rank`` of ``n`` on a radar chart: 2 pi rank / n."""
    return F.lit(2.0 * math.pi) * _col(rank) / _col(n)


def polar_x(r, theta) -> Column:
    return round_half_even_2(_col(r) * F.cos(_col(theta)))


def polar_y(r, theta) -> Column:
    return round_half_even_2(_col(r) * F.sin(_col(theta)))
