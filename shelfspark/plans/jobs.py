"""Jobs that write tables: the extraction job, the analysis job and report exports.

Outputs go to folders under one output path and are replaced on every run
(``mode('overwrite')``), so a rerun on the same input gives equal tables.
The returned DataFrames read the written tables back, which also cuts the
lineage of everything downstream.
"""

from __future__ import annotations

import hashlib
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.config import ShelfConfig
from shelfspark.operators import recommend, reports, resets, space
from shelfspark.operators.reshape import widen_brands
from shelfspark.plans.segmentation import Segmentation
from shelfspark.plans.shelf import ShelfAnalysis
from shelfspark.session import fresh_work_path, work_path
from shelfspark.sources.planograms import unkeyed_files

log = logging.getLogger(__name__)

REPORT_NAMES = ("master_report", "store_report", "radar_report", "pog_recommendation")


def input_tag(folder: str) -> str:
    """A short stable name for an input folder, to keep outputs of different inputs apart."""
    return hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]


def default_output(spark: SparkSession, job: str, folder: str) -> str:
    """A job's lasting folder for one input, where a restarted stream finds its state."""
    return work_path(spark, job, input_tag(folder))


def new_output(spark: SparkSession, job: str, folder: str) -> str:
    """A new folder for one run of a job on one input."""
    return fresh_work_path(spark, job, input_tag(folder))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the dataset at ``path`` and read it back."""
    spark = df.sparkSession
    if fmt == "csv":
        df.write.mode("overwrite").option("header", True).csv(path)
        return spark.read.option("header", True).csv(path)
    df.write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def build_store_brand_tables(analysis: ShelfAnalysis, out: str) -> dict[str, DataFrame]:
    """Extraction job: raw inputs to the brand metrics table and its intermediate tables.

    Writes listing lines, brand space, store sales, stores, the store
    planogram table and brand metrics. The later tables are made from the
    listing lines as written, so planograms are read once. Also writes the two exception lists
    (files whose name gives no key, listing lines whose UPC is missing from
    the item master) and logs their sizes. Neither is fatal.
    """
    tables: dict[str, DataFrame] = {}
    analysis.listing_lines = write_table(analysis.listing_lines, posixpath.join(out, "listing_lines"))
    tables["listing_lines"] = analysis.listing_lines
    tables["brand_space"] = write_table(analysis.brand_space, posixpath.join(out, "brand_space"))
    tables["store_sales"] = write_table(analysis.store_sales, posixpath.join(out, "store_sales"))
    tables["stores"] = write_table(analysis.store_attributes, posixpath.join(out, "stores"))
    tables["store_planogram"] = write_table(analysis.assignments, posixpath.join(out, "store_planogram"))
    tables["brand_metrics"] = write_table(analysis.brand_metrics, posixpath.join(out, "brand_metrics"))
    unkeyed = write_table(unkeyed_files(analysis.inputs.pog_words), posixpath.join(out, "unkeyed_files"))
    missing = write_table(
        space.lines_without_master(tables["listing_lines"], analysis.inputs.item_dims),
        posixpath.join(out, "lines_without_master"),
    )
    log.warning("planogram files without a key: %d", unkeyed.count())
    log.warning("listing lines whose UPC is missing from the item master: %d", missing.count())
    tables["unkeyed_files"] = unkeyed
    tables["lines_without_master"] = missing
    return tables


def analysis_reports(analysis: ShelfAnalysis, segments: DataFrame) -> dict[str, DataFrame]:
    recs = analysis.recommendations("cohort")
    return {
        "master_report": reports.master_report(analysis.frame, segments),
        "store_report": reports.store_report(recs),
        "radar_report": reports.radar_report(recs, segments, len(analysis.brands)),
        "pog_recommendation": reports.pog_recommendation(recs),
    }


def export_reports(report_frames: dict[str, DataFrame], out: str, fmt: str = "parquet") -> DataFrame:
    """Write each report to its own folder under ``out`` (replacing earlier
    output) with named columns and no row index; returns (report, rows, columns)."""
    spark = next(iter(report_frames.values())).sparkSession
    rows = []
    for name, df in report_frames.items():
        back = write_table(df, posixpath.join(out, name), fmt)
        rows.append((name, back.count(), len(back.columns)))
    return spark.createDataFrame(rows, "report string, rows bigint, columns int")


def export_by_cluster(master: DataFrame, out: str) -> DataFrame:
    """Write the master report partitioned by cluster, one folder per cluster;
    returns (cluster, rows) counted from what was written."""
    master.write.mode("overwrite").partitionBy("cluster").parquet(out)
    back = master.sparkSession.read.parquet(out)
    return back.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(F.count(F.lit(1)).alias("rows"))


def run_shelf_analysis(analysis: ShelfAnalysis, out: str, k: int | None = None) -> DataFrame:
    """Whole analysis job: brand metrics, store segments, recommendations and
    the four reports, each written as its own dataset under ``out``.
    Returns the store recommendation table as written."""
    tables = build_store_brand_tables(analysis, posixpath.join(out, "tables"))
    seg = Segmentation(analysis, "pca", k)
    segments = write_table(seg.segments, posixpath.join(out, "segments"))
    log.warning("store segments: k = %d", seg.k)
    recs = write_table(
        recommend.store_recommendation(analysis.recommendations("cohort")), posixpath.join(out, "store_recommendation")
    )
    export_reports(analysis_reports(analysis, segments), posixpath.join(out, "reports"))
    log.warning("brand metrics rows written: %d", tables["brand_metrics"].count())
    return recs


def run_shelf_reset(analysis: ShelfAnalysis, out: str) -> dict[str, DataFrame]:
    """Reset job: the space moves of every recommended store row and its shelves before and after, each written as a dataset."""
    recs = analysis.recommendations("cohort")
    return {
        "moves": write_table(resets.space_moves(recs), posixpath.join(out, "moves")),
        "shelves": write_table(resets.reset_shelves(recs), posixpath.join(out, "shelves")),
    }


def brand_measures_wide(analysis: ShelfAnalysis) -> DataFrame:
    """Wide store table: store attributes plus '<BRAND> <measure>' columns."""
    keys = ["store_id", "dbkey", "geography", "price_zone", "state", "pog"]
    return widen_brands(analysis.frame, keys, analysis.brands)
