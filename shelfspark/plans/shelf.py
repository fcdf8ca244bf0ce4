"""One shelf-space analysis over one set of raw inputs.

``ShelfAnalysis`` wires the sources and operators together. Every attribute
is a lazy DataFrame; nothing runs until an action, and Catalyst sees each
query as one plan from the parquet scans to the result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfspark.config import ShelfConfig
from shelfspark.functions.brands import BrandCanon
from shelfspark.operators import metrics, recommend, space
from shelfspark.operators.sales import store_sales_share
from shelfspark.sources.assignments import store_assignments, store_rows
from shelfspark.sources.items import item_master
from shelfspark.sources.planograms import listing_lines
from shelfspark.sources.tables import RawInputs
from shelfspark.sources.workbooks import SalesWorkbooks, store_attributes_from, store_sales_from


class ShelfAnalysis:
    """Lazy tables of one analysis: extraction, metrics and recommendations."""

    def __init__(self, inputs: RawInputs, config: ShelfConfig):
        self.inputs = inputs
        self.config = config

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, config: ShelfConfig) -> "ShelfAnalysis":
        return cls(RawInputs(spark, folder), config)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    # extraction -----------------------------------------------------------
    @cached_property
    def canon(self) -> BrandCanon:
        return BrandCanon(self.inputs.brand_aliases)

    @cached_property
    def listing_lines(self) -> DataFrame:
        return listing_lines(self.inputs.pog_words, self.inputs.layout.planograms)

    @cached_property
    def item_master(self) -> DataFrame:
        return item_master(self.inputs.item_dims, self.canon)

    @cached_property
    def linear_space(self) -> DataFrame:
        return space.listing_linear_space(self.listing_lines, self.item_master)

    @cached_property
    def brand_space(self) -> DataFrame:
        """Persisted: one row per planogram and brand, read by the brand list,
        the metrics and the unplaced-assignment check."""
        return space.brand_space(self.linear_space).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def workbooks(self) -> SalesWorkbooks:
        return SalesWorkbooks(self.inputs.sales_sheets, self.canon, self.inputs.layout.workbooks)

    @cached_property
    def kept_sales_rows(self) -> DataFrame:
        """Persisted: both the store sales and the store attributes come from these rows."""
        return self.workbooks.kept_rows().persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def store_sales(self) -> DataFrame:
        return store_sales_from(self.kept_sales_rows)

    @cached_property
    def store_attributes(self) -> DataFrame:
        return store_attributes_from(self.kept_sales_rows)

    @cached_property
    def sales_share(self) -> DataFrame:
        """Persisted: one row per store and brand, read by the brand list and the metrics."""
        return store_sales_share(self.store_sales).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def assignments(self) -> DataFrame:
        return store_assignments(self.inputs.store_pogs)

    # metrics --------------------------------------------------------------
    @cached_property
    def brand_table(self) -> DataFrame:
        return metrics.brand_table(self.sales_share, self.brand_space)

    @cached_property
    def brands(self) -> list[str]:
        """All brands in order, for results with a column or a dimension for each brand."""
        return self.brand_table.first()["brands"]

    @cached_property
    def frame(self) -> DataFrame:
        """Store-row frame: one row per store row with per-brand ``items``.
        Persisted: the donor sets, recommendations, reports and segment
        features all read it, some of them twice."""
        return metrics.store_row_frame(
            store_rows(self.assignments), self.sales_share, self.brand_space, self.store_attributes, self.brand_table
        ).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Drop the persisted intermediate tables of this analysis."""
        for name in ("brand_space", "kept_sales_rows", "sales_share", "frame"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    @cached_property
    def brand_metrics(self) -> DataFrame:
        return metrics.brand_metrics(self.frame)

    # recommendations ------------------------------------------------------
    def reallocation(self, mode: str | None = None) -> DataFrame:
        cfg = self.config if mode is None else self.config.with_mode(mode)
        return recommend.reallocation_frame(self.frame, cfg)

    def recommendations(self, mode: str | None = None) -> DataFrame:
        cfg = self.config if mode is None else self.config.with_mode(mode)
        return recommend.recommendation_frame(self.reallocation(mode), cfg)
