"""A typed catalog table of store assignments with 20-character text columns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

ASSIGNMENT_TEXT_LIMIT = 20


def create_assignment_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the table (store_id bigint, dbkey bigint, state varchar(20), pog varchar(20)) if absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} "
        f"(store_id BIGINT, dbkey BIGINT, state VARCHAR({ASSIGNMENT_TEXT_LIMIT}), pog VARCHAR({ASSIGNMENT_TEXT_LIMIT})) "
        f"USING parquet LOCATION '{location}'"
    )


def append_assignments(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append rows whose state and pog fit the column limits; return the refused rows.

    Over-long values are refused and reported, never cut short. The table's
    own VARCHAR check would reject them too, but only by failing the whole
    insert, so they are split off first.
    """
    fits = (F.length("state") <= ASSIGNMENT_TEXT_LIMIT) & (F.length("pog") <= ASSIGNMENT_TEXT_LIMIT)
    rows = rows.select("store_id", "dbkey", "state", "pog")
    accepted = rows.where(fits)
    refused = rows.where(~fits)
    accepted.write.insertInto(name)
    n = refused.count()
    if n:
        log.warning("%d assignment rows refused: state or pog longer than %d characters", n, ASSIGNMENT_TEXT_LIMIT)
    return refused
