"""Checks of the inputs against each other, and where each item is on the shelf."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_store_coverage(lines: DataFrame, assignments: DataFrame) -> DataFrame:
    """(upc, planograms, stores, facings) of each listed item, for recalls and delistings.

    ``stores`` counts the distinct stores that follow any planogram with the
    item; ``facings`` adds up the item's facings over all stores' planograms.
    Stores that follow the same planograms are counted as one group with a
    size, and an item meets these groups, never the stores: there is no row
    for each item and store. An item on every planogram is summed up in
    parts, as are the facings of a planogram with many lines.
    """
    listed = lines.where(F.col("upc").isNotNull()).groupBy("upc", "dbkey").agg(F.coalesce(F.sum("facings"), F.lit(0.0)).alias("facings"))
    pairs = assignments.select("store_id", "dbkey").distinct()
    groups = pairs.groupBy("store_id").agg(F.array_sort(F.collect_list("dbkey")).alias("planograms")).groupBy("planograms").agg(F.count("*").alias("size"))
    followed = groups.select("planograms", "size", F.explode("planograms").alias("dbkey"))
    stores = listed.join(followed, "dbkey").select("upc", "planograms", "size").distinct().groupBy("upc").agg(F.sum("size").alias("stores"))
    followers = pairs.groupBy("dbkey").agg(F.count("*").alias("followers"))
    totals = listed.join(followers, "dbkey", "left").groupBy("upc").agg(F.count("*").alias("planograms"), F.sum(F.col("facings") * F.coalesce("followers", F.lit(0))).alias("facings"))
    return totals.join(stores, "upc", "left").select("upc", "planograms", F.coalesce("stores", F.lit(0)).alias("stores"), "facings")


def printed_width_audit(printed: DataFrame, master: DataFrame) -> DataFrame:
    """Item master widths that are missing or differ from what planograms print, and the shelf inches this hides.

    An item's printed width is the one on most of its listing lines, the
    smallest if several are. ``hidden_inches`` is its facings on all lines
    times the printed width beyond the master's; a missing width counts as 0.
    """
    lines = printed.where(F.col("upc").isNotNull()).groupBy("upc", "printed_width").agg(F.count("*").alias("n"), F.sum("facings").alias("facings"))
    most = F.min(F.when(F.col("printed_width").isNotNull(), F.struct(-F.col("n"), "printed_width")))
    items = lines.groupBy("upc").agg(most["printed_width"].alias("printed_width"), F.sum("n").alias("lines"), F.coalesce(F.sum("facings"), F.lit(0.0)).alias("facings"))
    widths = master.where(F.col("upc").isNotNull()).select("upc", F.col("width").alias("master_width")).distinct()
    wrong = F.col("master_width").isNull() | (F.col("master_width") != F.col("printed_width"))
    hidden = F.col("facings") * (F.col("printed_width") - F.coalesce("master_width", F.lit(0.0)))
    return widths.join(items.where(F.col("printed_width").isNotNull()), "upc").where(wrong).select("upc", "master_width", "printed_width", "lines", hidden.alias("hidden_inches"))


def workbook_total_check(body: DataFrame) -> DataFrame:
    """Stated store totals of workbooks with a sheet for each brand, against the sum of those sheets.

    Takes the body rows of ``SalesWorkbooks``. Brand sheets without the store
    are found by counting those that have it, so no row exists for each store
    and sheet.
    """
    rows = body.where(F.col("role").isin("total", "brand") & F.col("store_id").isNotNull() & F.col("sales").isNotNull())
    of = lambda role, value: F.when(F.col("role") == role, F.col(value))
    totals = rows.groupBy("file", "store_id").agg(
        F.sum(of("total", "sales")).cast("decimal(18,2)").alias("stated_total"),
        F.coalesce(F.sum(of("brand", "sales")), F.lit(0)).cast("decimal(18,2)").alias("brand_total"),
        (F.max("brand_sheets") - F.count_distinct(of("brand", "sheet"))).cast("int").alias("missing_brands"),
    )
    difference = (F.col("stated_total") - F.col("brand_total")).cast("decimal(18,2)")
    return totals.where(F.col("stated_total").isNotNull()).select("file", "store_id", "stated_total", "brand_total", difference.alias("difference"), "missing_brands")


def space_elasticity(metrics: DataFrame) -> DataFrame:
    """(brand, store_rows, elasticity, r_squared): how sales rise with shelf space across store rows.

    The slope of ln(sales) on ln(space) by least squares: 1 if sales grow in
    proportion to space, 0 if more space sells no more. Only rows with both
    above 0 count. NULL where all spaces are equal; r_squared also where all sales are.
    """
    rows = metrics.where((F.col("sales") > 0) & (F.col("space") > 0)).select("brand", "sales", F.round("space", 6).alias("inches"), F.ln(F.col("sales").cast("double")).alias("y"), F.ln("space").alias("x"))
    fits = rows.groupBy("brand").agg(
        F.count("*").alias("store_rows"),
        F.when(F.min("inches") < F.max("inches"), F.regr_slope("y", "x")).alias("elasticity"),
        F.when((F.min("inches") < F.max("inches")) & (F.min("sales") < F.max("sales")), F.regr_r2("y", "x")).alias("r_squared"),
    )
    return fits.select("brand", "store_rows", "elasticity", "r_squared")
