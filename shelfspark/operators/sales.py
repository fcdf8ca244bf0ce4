"""Sales shares per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def store_sales_share(sales: DataFrame) -> DataFrame:
    """(store_id, brand, sales, sales_share): each brand's share of its store's
    dollar sales, the total summed exactly in decimal; NULL when it is 0.
    Taken per store, before any planogram join, so a store on two planograms
    keeps one share per brand."""
    total = F.sum("sales").over(Window.partitionBy("store_id"))
    return sales.withColumn(
        "sales_share", F.try_divide(F.col("sales").cast("double"), total.cast("double"))
    )


def store_planogram_sales(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Store sales and shares repeated under every planogram the store follows."""
    pairs = assignments.select("store_id", "dbkey").distinct()
    return shares.join(pairs, "store_id").select("store_id", "dbkey", "brand", "sales", "sales_share")
