"""Access to the raw input tables of one analysis folder."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.layouts import FileLayout

RAW_TABLES = ("pog_words", "item_dims", "sales_sheets", "store_pogs", "brand_aliases")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def stream_path(folder: str, name: str) -> str:
    """The path of ``<folder>/<name>.parquet`` for Spark's file streams.

    They take a folder or a pattern, not a file. Written as a pattern, the path
    stands for the table whether it is a single file or a folder of part files.
    """
    return posixpath.join(folder, f"{name}.parque[t]")


@dataclass
class RawInputs:
    """The five raw inputs of a shelf-space analysis, read lazily from one folder.

    pog_words      word boxes found on planogram PDF pages
    item_dims      the item master sheet, all text as typed
    sales_sheets   every row of every sheet of the sales workbooks
    store_pogs     the store-to-planogram list
    brand_aliases  short or plural brand spellings and their canonical brand

    ``layout`` says where planograms and workbooks hold what.
    """

    spark: SparkSession
    folder: str | None
    frames: dict[str, DataFrame] | None = None
    layout: FileLayout = field(default_factory=FileLayout)

    def table(self, name: str) -> DataFrame:
        if self.frames is not None:
            return self.frames[name]
        return read_table(self.spark, self.folder, name)

    @cached_property
    def pog_words(self) -> DataFrame:
        return self.table("pog_words")

    @cached_property
    def item_dims(self) -> DataFrame:
        return self.table("item_dims")

    @cached_property
    def sales_sheets(self) -> DataFrame:
        return self.table("sales_sheets")

    @cached_property
    def store_pogs(self) -> DataFrame:
        return self.table("store_pogs")

    @cached_property
    def brand_aliases(self) -> DataFrame:
        return self.table("brand_aliases")
