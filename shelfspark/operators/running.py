"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import fresh_work_path


def running_totals(rows: DataFrame, group: str, order: list[Column], value: str) -> DataFrame:
    """Adds to each row its ``position`` in its group (from 1), the ``running`` sum of ``value`` up to it, and the group's ``total``.

    A window over the group alone would bring a large group to one task. Here
    all rows are cut into ranges of group and order and written to the shared
    folder with their range's number; positions and sums are taken within a
    range, and what earlier ranges of the group hold is added from one row for
    each group and range. Null is a group of its own.
    """
    spark = rows.sparkSession
    path = fresh_work_path(spark, "ranges")
    rows.repartitionByRange(F.asc_nulls_first(group), *order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    of_group = Window.partitionBy("__group")  # one row for each range
    earlier = of_group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(F.col(group).alias("__group"), F.col("range").alias("__range")).agg(F.count("*").alias("__n"), F.sum(value).alias("__sum"))
    carried = sums.select(
        "__group",
        "__range",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__rows_before"),
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__sum_before"),
        F.sum("__sum").over(of_group).alias("total"),
    )
    inside = Window.partitionBy(group, "range").orderBy(*order)
    joined = ranged.withColumns({"position": F.row_number().over(inside), "running": F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0))}).join(
        carried, F.col(group).eqNullSafe(F.col("__group")) & (F.col("range") == F.col("__range"))
    )
    return joined.select(*rows.columns, (F.col("__rows_before") + F.col("position")).alias("position"), (F.col("__sum_before") + F.col("running")).alias("running"), "total")
