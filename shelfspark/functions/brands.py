"""Canonical brand names.

Brands are written many ways across the item master, sheet names and product
labels ('Hill  Crest', 'hillcrest ', 'HILLCREST', 'PVL'). They meet after
upper-casing with Unicode rules, removing every space and applying an alias
table once (no chains). Accents and other characters are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squeezed_upper(c) -> Column:
    """Upper-case with Unicode rules and remove every U+0020 space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(F.upper(c), F.lit(" "), F.lit(""))


class BrandCanon:
    """Maps raw brand text to its canonical brand using an alias table
    with columns ``alias`` and ``brand`` (both already squeezed)."""

    def __init__(self, aliases: DataFrame):
        self.aliases = aliases.select("alias", "brand").where(F.col("alias").isNotNull())

    def apply(self, df: DataFrame, raw: str, out: str) -> DataFrame:
        """Add column ``out`` with the canonical form of column ``raw``.

        An alias with several brands stands for the smallest by code point.
        """
        known = self.aliases.groupBy(F.col("alias").alias("__alias")).agg(F.min("brand").alias("__alias_brand"))
        return (
            df.withColumn("__squeezed_brand", squeezed_upper(raw))
            .join(known, F.col("__squeezed_brand") == F.col("__alias"), "left")
            .withColumn(out, F.coalesce("__alias_brand", "__squeezed_brand"))
            .drop("__squeezed_brand", "__alias", "__alias_brand")
        )
