"""The store-to-planogram list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_assignments(store_pogs: DataFrame) -> DataFrame:
    """(store_id, dbkey, state, pog): distinct complete rows of the store list.

    A store on two planograms gives two rows; keys without a planogram file
    are kept here and fall out when joined with space.
    """
    return (
        store_pogs.where(
            F.col("store_number").isNotNull()
            & F.col("dbkey").isNotNull()
            & F.col("desc9").isNotNull()
            & F.col("pog_name").isNotNull()
        )
        .select(
            F.col("store_number").alias("store_id"),
            "dbkey",
            F.col("desc9").alias("state"),
            F.col("pog_name").alias("pog"),
        )
        .distinct()
    )


def store_rows(assignments: DataFrame) -> DataFrame:
    """Distinct (store_id, dbkey) with the smallest (state, pog) by code point."""
    return assignments.groupBy("store_id", "dbkey").agg(F.min(F.struct("state", "pog")).alias("sp")).select(
        "store_id", "dbkey", F.col("sp.state").alias("state"), F.col("sp.pog").alias("pog")
    )
