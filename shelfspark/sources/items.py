"""The item master: UPC, brand and shelf width per item."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfspark.functions.brands import BrandCanon
from shelfspark.functions.text import legacy_width_inches, width_inches


def item_master(item_dims: DataFrame, canon: BrandCanon) -> DataFrame:
    """(upc, brand, width, item_desc), one row per input row.

    Repeated rows and repeated UPCs are kept: a UPC listed twice counts its
    space twice downstream. ``brand`` is canonical; ``width`` is in inches or NULL.
    """
    out = canon.apply(item_dims.select("upc", "brand", "item_desc", "width_text"), "brand", "canonical")
    return out.select("upc", out["canonical"].alias("brand"), width_inches("width_text").alias("width"), "item_desc")


def legacy_item_widths(item_dims: DataFrame) -> DataFrame:
    """(upc, width_text, width) under the older width rule, to compare space figures."""
    return item_dims.select("upc", "width_text", legacy_width_inches("width_text").alias("width"))
