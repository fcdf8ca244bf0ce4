"""Session settings and the shared work folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs on any cluster size: adaptive execution
# re-plans joins from runtime sizes (broadcasting a side only once its real
# size is known to be small) and splits skewed partitions, e.g. the
# chain-wide planogram that holds a large share of all listing lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shelfspark") -> SparkSession:
    """A session with the recommended settings; for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, written intermediate tables and stream state live here so
    that they survive the loss of any executor, and a restarted job finds its
    stream checkpoints again. Where the setting is missing, the folder given
    to ``SparkContext.setCheckpointDir`` serves. A local session can do without
    either and uses its warehouse folder; on a cluster that is an error.
    """
    context = spark.sparkContext
    path = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path and not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not path:
        path = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for outputs of a named job."""
    return posixpath.join(shared_dir(spark), "shelfspark", *parts)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)
