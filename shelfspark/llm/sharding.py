"""Sharding by rendezvous hashing of stable record keys."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shelfspark.session import fresh_work_path


def shard_of(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard of a key: each shard draws a number from the key and its own place in ``weights``; the best draw wins.

    Shard i gets keys in proportion to ``weights[i]``, none if that is 0. A
    key's draws do not depend on the other shards. So a shard added at the end
    takes keys from all others and moves none between them, one whose weight
    falls to 0 hands its keys to the others, and a changed weight moves keys
    only to or from that shard. Keys are hashed as text: 7 and '7' are the
    same key. Null is a key like any other.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    text = (F.col(key) if isinstance(key, str) else key).cast("string")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            number = (F.pmod(F.xxhash64(text, F.lit(shard)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
            draws.append(F.struct((F.log(number) / float(weight)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def place_in_shards(records: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """All records with their ``shard`` and their ``slot`` in it: 0, 1, 2, ... without gaps.

    Each task numbers the records that it reads itself, shard by shard; only
    the tasks' counts are summed up, so a shard or a key with a large part of
    all records needs no task of its own. The records are written to the
    shared folder with their numbers, which makes the slots final: pass the
    columns that are needed. Records with equal keys get one shard and a slot
    each. An empty table gives an empty one; columns named shard or slot are
    replaced.
    """
    spark = records.sparkSession
    kept = records.drop("shard", "slot")
    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("record"), shard_of(F.col(f"`{key}`"), weights).alias("shard"))

    def number(batches):
        task, seen = TaskContext.get().partitionId(), np.zeros(len(weights), np.int64)
        for batch in batches:
            shards = batch.column(1).to_numpy()
            order = np.argsort(shards, kind="stable")
            counts = np.bincount(shards, minlength=len(weights))
            place = np.empty(len(shards), np.int64)
            place[order] = np.arange(len(shards)) + np.repeat(seen - (np.cumsum(counts) - counts), counts)
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(shards), task, np.int32)), pa.array(place)], ["record", "shard", "task", "place"])

    path = fresh_work_path(spark, "shards")
    schema = StructType([rows.schema["record"], StructField("shard", IntegerType()), StructField("task", IntegerType()), StructField("place", LongType())])
    rows.mapInArrow(number, schema).write.option("compression", "zstd").parquet(path)
    placed = spark.read.parquet(path)
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    counts = placed.groupBy("shard", "task").agg(F.count("*").alias("n"))
    starts = counts.select("shard", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), ["shard", "task"]).select("record.*", "shard", (F.col("start") + F.col("place")).alias("slot"))


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the records of ``place_in_shards`` as Parquet, a folder for each shard.

    A file holds a run of at most ``rows_per_file`` slots in order, so files have the
    same size in large and small shards.
    """
    run = F.floor(F.col("slot") / rows_per_file)
    placed.withColumn("run", run).repartition("shard", "run").sortWithinPartitions("shard", "slot").drop("run").write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
