"""Keep the brand metrics table current while raw rows of all five inputs arrive.

The five inputs are read as file streams and merged into one stream with a
typed column for the rows of each, so a single checkpoint orders all arrivals.
Each micro-batch is written to a store as it is read, in a folder of its own
that a replay overwrites. The brand metrics of all
input seen so far are then recomputed and merged into the kept table by key
(store_id, dbkey, brand): new keys are inserted, changed rows updated, and
keys whose store row vanished deleted. Each merge writes a new version, so
readers always see a whole table.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.config import ShelfConfig
from shelfspark.operators.metrics import METRIC_COLUMNS
from shelfspark.plans.shelf import ShelfAnalysis
from shelfspark.sources.tables import RAW_TABLES, RawInputs, stream_path
from shelfspark.streaming.space_stream import latest_version, stored_or_none

log = logging.getLogger(__name__)

KEY = ["store_id", "dbkey", "brand"]


class BrandMetricsUpsert:
    def __init__(self, spark: SparkSession, state_dir: str, schemas: dict[str, StructType], config: ShelfConfig):
        self.spark = spark
        self.state_dir = state_dir
        self.schemas = schemas
        self.config = config

    @property
    def store_path(self) -> str:
        return posixpath.join(self.state_dir, "store")

    @property
    def metrics_path(self) -> str:
        return posixpath.join(self.state_dir, "brand_metrics")

    def current(self) -> DataFrame | None:
        return latest_version(self.spark, self.metrics_path)

    def _stored(self, table: str) -> DataFrame:
        """All rows of a table so far; other tables' rows are skipped by the statistics of the files."""
        stored = stored_or_none(self.spark, self.store_path)
        return self.spark.createDataFrame([], self.schemas[table]) if stored is None else stored.where(F.col("table") == table).select(f"{table}.*")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(self.store_path, f"batch_id={batch_id}"))
        frames = {t: self._stored(t) for t in RAW_TABLES}
        analysis = ShelfAnalysis(RawInputs(self.spark, None, frames), self.config)
        fresh = analysis.brand_metrics.select(*METRIC_COLUMNS)
        old = self.current()
        if old is not None:
            joined = old.select(*KEY, F.lit(True).alias("old")).join(fresh.select(*KEY, F.lit(True).alias("new")), KEY, "full")
            counts = joined.agg(
                F.count_if(F.col("old").isNull()).alias("inserted"), F.count_if(F.col("new").isNull()).alias("deleted")
            ).first()
            log.warning("brand metrics merge %d: %d inserted, %d deleted", batch_id, counts["inserted"], counts["deleted"])
        fresh.write.mode("overwrite").parquet(posixpath.join(self.metrics_path, f"version={batch_id}"))
        analysis.release()

    def arrivals(self, folder: str, files_per_batch: int | None = None, sources: dict[str, str] | None = None) -> DataFrame:
        """All inputs as one stream: the table's name, and a column for each table that holds its rows."""
        streams = []
        for table in RAW_TABLES:
            reader = self.spark.readStream.schema(self.schemas[table])
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            src = reader.parquet((sources or {}).get(table) or stream_path(folder, table))
            rows = [F.struct("*").alias(t) if t == table else F.lit(None).cast(self.schemas[t]).alias(t) for t in RAW_TABLES]
            streams.append(src.select(F.lit(table).alias("table"), *rows))
        merged = streams[0]
        for s in streams[1:]:
            merged = merged.unionByName(s)
        return merged

    def run(self, folder: str, files_per_batch: int | None = None, sources: dict[str, str] | None = None) -> DataFrame:
        """Stream every input table to the end of what is available, then
        return the kept table. Each table is read from ``sources[table]`` (a
        folder of its files) or else from '<table>.parquet' in ``folder``."""
        query = (
            self.arrivals(folder, files_per_batch, sources).writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", posixpath.join(self.state_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        cur = self.current()
        if cur is None:
            cur = self.spark.createDataFrame([], fresh_schema())
        return cur.select(*METRIC_COLUMNS)


def fresh_schema() -> str:
    return (
        "store_id bigint, dbkey bigint, brand string, geography string, price_zone string, state string, pog string, "
        "sales decimal(18,2), sales_share double, space double, space_share double, brand_index double, "
        "dollars_per_inch double"
    )
