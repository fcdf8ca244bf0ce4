"""Long <-> wide reshaping of brand tables and column selection by name pattern.

The wide form has one column per brand and measure, named '<BRAND> <measure>',
as spreadsheet exports expect. Inside the package brands stay in a column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Measures of the wide brand table and their column-name suffixes.
WIDE_MEASURES = {
    "sales": "Dollar Sales",
    "sales_share": "Dollar Sales Share",
    "space": "Space",
    "space_share": "Space Share",
    "brand_index": "Index",
    "dollars_per_inch": "Dollars per Linear Inch",
}


def pivot_brands(long_df: DataFrame, keys: list[str], brands: list[str], measures: dict[str, str] = WIDE_MEASURES) -> DataFrame:
    """Long -> wide: one '<BRAND> <suffix>' column per brand and measure.

    The brand list is passed in, so the pivot runs no extra job to find it.
    A repeated (keys, brand) pair is an error rather than a silent pick.
    """
    checked = long_df.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*keys, "brand")))
    checked = checked.withColumn(
        "__ok", F.when(F.col("__n") > 1, F.raise_error(F.lit("duplicate key and brand in pivot"))).otherwise(F.lit(True))
    )
    aggs = [F.first(F.col(m)).alias(m) for m in measures]
    wide = checked.where(F.col("__ok")).groupBy(*keys).pivot("brand", brands).agg(*aggs)
    renames = {}
    for b in brands:
        for m, suffix in measures.items():
            src = f"{b}_{m}" if len(measures) > 1 else b
            renames[src] = f"{b} {suffix}"
    return wide.withColumnsRenamed(renames)


def widen_brands(frame: DataFrame, keys: list[str], brands: list[str], measures: dict[str, str] = WIDE_MEASURES) -> DataFrame:
    """Store-row frame -> wide: the same columns as ``pivot_brands``, read from each row's brand array.

    The array holds all ``brands`` in order, so this is a projection: nothing is grouped or shuffled.
    """
    cells = [F.col("items")[i][m].alias(f"{b} {suffix}") for i, b in enumerate(brands) for m, suffix in measures.items()]
    return frame.select(*keys, *cells)


def wide_to_long(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Wide -> long: (keys..., brand, measure, value) for each row and each column that is no key.

    Brands and measures come from the column names alone: the brand is the
    name before its first space, the measure the rest. Values are doubles;
    NULL cells keep their row.
    """
    names = [c for c in wide.columns if c not in keys]
    cell = lambda c: F.struct(F.lit(c.partition(" ")[0]).alias("brand"), F.lit(c.partition(" ")[2]).alias("measure"), F.col(f"`{c}`").cast("double").alias("value"))
    if not names:
        return wide.select(*keys, F.lit("").alias("brand"), F.lit("").alias("measure"), F.lit(0.0).alias("value")).limit(0)
    return wide.select(*keys, F.inline(F.array(*map(cell, names))))


def select_matching(df: DataFrame, include: str | None = None, exclude: str | None = None, keep: list[str] = ()) -> DataFrame:
    """Keep columns whose name matches ``include`` and not ``exclude``
    (unanchored, case-sensitive regular expressions), plus ``keep``."""
    chosen = []
    for c in df.columns:
        if c in keep:
            chosen.append(c)
            continue
        if include is not None and not re.search(include, c):
            continue
        if exclude is not None and re.search(exclude, c):
            continue
        chosen.append(c)
    return df.select(*[F.col(f"`{c}`") for c in chosen])
