"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

RAW_TABLES = ("pog_words", "item_dims", "sales_sheets", "store_pogs", "brand_aliases")


def duckdb_rows(folder: str, sql: str, tables=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 2) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalised(rows, digits: int = 6) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 6):
    """Spark result equals the DuckDB result: same column names and the same
    rows as a multiset, floats compared after rounding to ``digits``."""
    ddb_cols, ddb_rows = duckdb_rows(folder, sql)
    assert spark_df.columns == ddb_cols, (spark_df.columns, ddb_cols)
    got = normalised(spark_df.collect(), digits)
    want = normalised(ddb_rows, digits)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diffs = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"{len(got)} rows differ, first: {diffs}")
