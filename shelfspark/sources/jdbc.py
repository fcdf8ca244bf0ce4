"""Store assignments from a relational database, read in parallel partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC as ``num_partitions`` range queries on
    ``partition_column`` (e.g. the store number), so every executor pulls a
    slice. Filters and column selections on the result are pushed into the
    database's queries."""
    return spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def assignments_from_jdbc(spark: SparkSession, url: str, table: str, lower: int, upper: int, parts: int, properties=None) -> DataFrame:
    """Store-to-planogram rows (store_number, dbkey, desc9, pog_name) partitioned by store number."""
    df = read_jdbc_table(spark, url, table, "store_number", lower, upper, parts, properties)
    return df.select("store_number", "dbkey", "desc9", "pog_name")
