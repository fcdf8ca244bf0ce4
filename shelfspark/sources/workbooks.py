"""Sales workbooks: every sheet row as (file, sheet, sheet_no, row_no, cells).

Two layouts exist. A workbook with several sheets has a total sheet (store
attributes), brand index sheets (skipped) and one sheet per brand named by
the brand. A workbook with one sheet is long: one line per store and product,
the product's label ending in its brand. A ``WorkbookLayout`` says where
headers stand and what they read.

Partitioning: sheets are routed on a small per-sheet table that adaptive
execution broadcasts; body rows are then de-duplicated on (file, sheet,
cells) and checked per (file, store), groups bounded by the number of brand
sheets. A sheet holding a third of all rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.brands import BrandCanon
from shelfspark.functions.text import DECIMAL_PATTERN, blank_to_null, product_brand_text
from shelfspark.sources.layouts import WorkbookLayout

# Columns that are read by their header texts in the layout.
COLUMNS = ("store", "sales", "product", "geography", "price_zone")


def sheet_routing(sales_sheets: DataFrame, canon: BrandCanon, layout: WorkbookLayout = WorkbookLayout()) -> DataFrame:
    """(file, sheet, sheet_no, role, brand, header_row), one row per sheet.

    One sheet in the workbook: role 'long'. Several: 'index' if the upper-cased
    name contains the layout's index mark, else 'total' if it contains the
    total mark, else 'brand' (tested in that order). Sheet order never
    matters. ``brand`` is the canonical sheet name of brand sheets.
    """
    sheets = sales_sheets.groupBy("file", "sheet").agg(F.min("sheet_no").alias("sheet_no"))
    n_sheets = F.count(F.lit(1)).over(Window.partitionBy("file"))
    upper = F.upper(F.col("sheet"))
    routed = sheets.withColumn("n_sheets", n_sheets).withColumn(
        "role",
        F.when(F.col("n_sheets") == 1, F.lit("long"))
        .when(upper.contains(layout.index_mark), F.lit("index"))
        .when(upper.contains(layout.total_mark), F.lit("total"))
        .otherwise(F.lit("brand")),
    )
    routed = canon.apply(routed, "sheet", "sheet_brand")
    return routed.select(
        "file",
        "sheet",
        F.col("sheet_no").cast("int").alias("sheet_no"),
        "role",
        F.when(F.col("role") == "brand", F.col("sheet_brand")).alias("brand"),
        F.when(F.col("role") == "long", F.lit(layout.long_header_row))
        .otherwise(F.lit(layout.header_row))
        .cast("int")
        .alias("header_row"),
    )


def _blank(c):
    return F.coalesce(F.trim(c), F.lit("")) == F.lit("")


class SalesWorkbooks:
    """Readers over the sheet rows of all sales workbooks."""

    def __init__(self, sales_sheets: DataFrame, canon: BrandCanon, layout: WorkbookLayout = WorkbookLayout()):
        self.sales_sheets = sales_sheets
        self.canon = canon
        self.layout = layout

    def routing(self) -> DataFrame:
        return sheet_routing(self.sales_sheets, self.canon, self.layout)

    def _layout(self) -> DataFrame:
        """Routing plus the places of each sheet's columns, of all its headed cells, and the number of brand sheets of its workbook."""
        routing = self.routing().where(F.col("role") != "index")
        header_rows = F.col("row_no").isin(self.layout.header_row, self.layout.long_header_row)
        rows = self.sales_sheets.where(header_rows).select("file", "sheet", "row_no", "cells")
        header = rows.join(routing.select("file", "sheet", "header_row"), ["file", "sheet"]).where(
            F.col("row_no") == F.col("header_row")
        )
        places = F.sequence(F.lit(1), F.greatest(F.size("cells"), F.lit(1)))
        header = header.select(
            "file",
            "sheet",
            F.filter(places, lambda i: ~_blank(F.try_element_at(F.col("cells"), i))).alias("headed"),
            *[F.nullif(F.array_position("cells", getattr(self.layout, c)), F.lit(0)).cast("int").alias(f"{c}_at") for c in COLUMNS],
        )
        brand_sheets = F.sum(F.when(F.col("role") == "brand", 1).otherwise(0)).over(Window.partitionBy("file"))
        return routing.withColumn("brand_sheets", brand_sheets.cast("int")).join(header, ["file", "sheet"], "left")

    def body_rows(self) -> DataFrame:
        """Body rows of every non-index sheet, exact repeats within a sheet counted once,
        with the cells typed: blank text is NULL, non-numeric store numbers and sales are NULL."""
        # Repeats go before the join, by a shuffle on the cells too, so that a large sheet is spread over tasks.
        rows = self.sales_sheets.groupBy("file", "sheet", "cells").agg(F.max("row_no").alias("row_no"))
        body = rows.join(self._layout(), ["file", "sheet"]).where(F.col("row_no") > F.col("header_row"))
        cell = lambda name: F.try_element_at(F.col("cells"), F.col(f"{name}_at"))
        store_txt, sales_txt, product = blank_to_null(cell("store")), blank_to_null(cell("sales")), cell("product")
        filled = F.forall(F.coalesce("headed", F.array().cast("array<int>")), lambda i: ~_blank(F.try_element_at(F.col("cells"), i)))
        return body.select(
            "file",
            "sheet",
            "role",
            "brand_sheets",
            F.when(F.col("role") == "brand", F.col("brand")).alias("sheet_brand"),
            blank_to_null(cell("geography")).alias("geography"),
            blank_to_null(cell("price_zone")).alias("price_zone"),
            F.when(store_txt.rlike(DECIMAL_PATTERN), store_txt.try_cast("decimal(38,6)").try_cast("bigint")).alias(
                "store_id"
            ),
            F.when(sales_txt.rlike(DECIMAL_PATTERN), sales_txt.try_cast("decimal(18,2)")).alias("sales"),
            F.when(blank_to_null(product).isNotNull(), product).alias("product"),
            F.when(F.col("role") == "long", filled).alias("long_row_complete"),
        )

    def product_brands(self) -> DataFrame:
        """(product, brand): brand of every distinct non-blank product label of long workbooks."""
        labels = self.body_rows().where((F.col("role") == "long") & F.col("product").isNotNull()).select("product").distinct()
        return self.canon.apply(labels.withColumn("raw", product_brand_text("product", self.layout.brand_separator)), "raw", "brand").select(
            "product", "brand"
        )

    def store_completeness(self) -> DataFrame:
        """Per multi-sheet workbook and store: how many brand sheets carry its sales
        and whether the total sheet gives its attributes. Only complete stores
        reach the sales table."""
        body = self.body_rows().where(F.col("role").isin("total", "brand") & F.col("store_id").isNotNull())
        brand_with_sales = F.when((F.col("role") == "brand") & F.col("sales").isNotNull(), F.col("sheet"))
        attrs = (F.col("role") == "total") & F.col("geography").isNotNull() & F.col("price_zone").isNotNull()
        out = body.groupBy("file", "store_id").agg(
            F.max("brand_sheets").alias("brand_sheets"),
            F.count_distinct(brand_with_sales).cast("int").alias("brands_with_sales"),
            F.max(attrs).alias("has_attributes"),
        )
        return out.withColumn(
            "complete", F.col("has_attributes") & (F.col("brands_with_sales") == F.col("brand_sheets"))
        )

    def kept_rows(self) -> DataFrame:
        """Rows that reach the sales and store tables: (kind, store_id, brand,
        sales, geography, price_zone) where kind is 'sales' or 'store'.

        Multi-sheet: a store counts only when its total-sheet row has its
        attributes and every brand sheet has its sales; it then gives one
        sales row per brand sheet and its total-sheet attributes. Long: rows
        with any blank cell under a header, or no brand, are dropped.
        """
        long, brand, total = (F.col("role") == role for role in ("long", "brand", "total"))
        whole = F.col("long_row_complete") & F.col("sales").isNotNull() & F.col("product").isNotNull()
        body = self.body_rows().where(F.col("store_id").isNotNull() & (brand | total | (long & whole)))
        per_store = Window.partitionBy("file", "store_id")
        brand_with_sales = F.when(brand & F.col("sales").isNotNull(), F.col("sheet"))
        attrs = total & F.col("geography").isNotNull() & F.col("price_zone").isNotNull()
        complete = F.max(attrs).over(per_store) & (F.size(F.collect_set(brand_with_sales).over(per_store)) == F.col("brand_sheets"))
        kept = body.withColumn("complete", complete).where(long | (F.col("complete") & (attrs | brand_with_sales.isNotNull())))
        label = F.when(long, product_brand_text("product", self.layout.brand_separator))
        kept = self.canon.apply(kept.withColumn("raw", label), "raw", "long_brand").where(~long | F.col("long_brand").isNotNull())
        # All rows are read once: those of long sheets give a row of both kinds, the others one.
        none = F.lit(None)
        sales = F.struct(
            F.lit("sales").alias("kind"), "store_id", F.coalesce("long_brand", "sheet_brand").alias("brand"), "sales",
            none.cast("string").alias("geography"), none.cast("string").alias("price_zone"),
        )
        store = F.struct(
            F.lit("store").alias("kind"), "store_id", none.cast("string").alias("brand"), none.cast("decimal(18,2)").alias("sales"),
            "geography", "price_zone",
        )
        return kept.select(F.inline(F.when(long, F.array(sales, store)).when(brand, F.array(sales)).otherwise(F.array(store))))


def store_sales_from(kept: DataFrame) -> DataFrame:
    """(store_id, brand, sales): dollar sales per store and canonical brand, summed exactly."""
    return (
        kept.where(F.col("kind") == "sales")
        .groupBy("store_id", "brand")
        .agg(F.sum("sales").cast("decimal(18,2)").alias("sales"))
    )


def store_attributes_from(kept: DataFrame) -> DataFrame:
    """(store_id, geography, price_zone) of every store with sales: the smallest
    attribute pair by code point, geography first."""
    with_sales = kept.where(F.col("kind") == "sales").select("store_id")
    return (
        kept.where(F.col("kind") == "store")
        .groupBy("store_id")
        .agg(F.min(F.struct("geography", "price_zone")).alias("gp"))
        .join(with_sales, "store_id", "left_semi")
        .select("store_id", F.col("gp.geography").alias("geography"), F.col("gp.price_zone").alias("price_zone"))
    )
