"""Named jobs over one input folder.

Each function takes a SparkSession and the folder holding the raw input
tables (``pog_words``, ``item_dims``, ``sales_sheets``, ``store_pogs``,
``brand_aliases`` as parquet) and returns a lazy DataFrame. Jobs that write
tables put them under the session's shared folder (``spark.checkpoint.dir``).

The parameters of the nut-butter category analysis are kept together in
``CATEGORY``: the priority brand that receives freed space, the protected
brand that never gives space up, and the index thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.config import ShelfConfig
from shelfspark.operators import audits, lookups, metrics, recommend, resets, space, versions
from shelfspark.operators.sales import store_planogram_sales as _store_planogram_sales
from shelfspark.plans.shelf import ShelfAnalysis
from shelfspark.sources import planograms
from shelfspark.sources.assignments import store_assignments
from shelfspark.sources.items import legacy_item_widths
from shelfspark.sources.tables import RawInputs, stream_path

# Business rules of the nut-butter category analysis.
CATEGORY = ShelfConfig(
    priority_brand="HILLCREST",
    protected_brands=("GOLDENACRE",),
    over_threshold=120.0,
    under_threshold=80.0,
    index_decimals=9,
)

# Parameters of the ad hoc lookups.
LOOKUP_STATE = "nc"
LOOKUP_DESCRIPTION_PREFIX = "hill"
FAIR_INDEX_MIN_SALES = 1000.0
HIGH_SALES_THRESHOLD = 100000.0
HISTOGRAM_BINS = 5
FIRST_ROWS = 10


def analysis(spark: SparkSession, folder: str, config: ShelfConfig = CATEGORY) -> ShelfAnalysis:
    return ShelfAnalysis.from_folder(spark, folder, config)


def written(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as table ``name`` to a new folder under the shared one, so
    that results of earlier runs stay readable, and return it read back."""
    from shelfspark.plans.jobs import new_output, write_table

    return write_table(df, new_output(spark, f"tables/{name}", folder))


# planogram extraction ---------------------------------------------------------
def pog_word_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Printed table rows of every planogram page, thirteen cells each."""
    return planograms.page_rows(RawInputs(spark, folder).pog_words)


def pog_file_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Planogram key of every planogram file, NULL when its name has none."""
    return planograms.file_keys(RawInputs(spark, folder).pog_words)


def planogram_listing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listing lines (planogram key, UPC, facings, description),
    written as a table; files whose name gives no key are written to
    their own table and counted in the log."""
    import logging

    a = analysis(spark, folder)
    unkeyed = written(spark, folder, "unkeyed_files", planograms.unkeyed_files(a.inputs.pog_words))
    logging.getLogger(__name__).warning("planogram files without a key: %d", unkeyed.count())
    return written(spark, folder, "listing_lines", a.listing_lines)


def listing_linear_space(spark: SparkSession, folder: str) -> DataFrame:
    """Linear shelf inches of each listing line matched to the item master."""
    return analysis(spark, folder).linear_space


def brand_space(spark: SparkSession, folder: str) -> DataFrame:
    """Linear space and share of space of each brand on each planogram."""
    return written(spark, folder, "brand_space", analysis(spark, folder).brand_space)


def listing_lines_without_master(spark: SparkSession, folder: str) -> DataFrame:
    """Listing lines whose UPC is missing from the item master."""
    a = analysis(spark, folder)
    return space.lines_without_master(a.listing_lines, a.inputs.item_dims)


# item master ------------------------------------------------------------------
def item_master_load(spark: SparkSession, folder: str) -> DataFrame:
    """Item master with canonical brand and width in inches, every row kept."""
    return analysis(spark, folder).item_master


def item_width_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Item widths under the older width rule."""
    return legacy_item_widths(RawInputs(spark, folder).item_dims)


def canonical_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw brand spelling (item master, brand sheets, product labels) and its canonical brand."""
    a = analysis(spark, folder)
    items = a.inputs.item_dims.where(F.col("brand").isNotNull()).select(
        F.lit("item").alias("source"), F.col("brand").alias("raw_brand")
    )
    sheets = a.workbooks.routing().where(F.col("role") == "brand").select(
        F.lit("sheet").alias("source"), F.col("sheet").alias("raw_brand")
    )
    from shelfspark.functions.text import product_brand_text

    products = (
        a.workbooks.body_rows()
        .where((F.col("role") == "long") & F.col("product").isNotNull())
        .select(F.lit("product").alias("source"), product_brand_text("product").alias("raw_brand"))
        .where(F.col("raw_brand").isNotNull())
    )
    raw = items.unionByName(sheets).unionByName(products).distinct()
    return a.canon.apply(raw, "raw_brand", "brand")


def product_brand_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Brand of every product label of single-sheet sales workbooks."""
    return analysis(spark, folder).workbooks.product_brands()


def sales_sheet_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Role, header row and brand of every sheet of every sales workbook."""
    return analysis(spark, folder).workbooks.routing()


def sales_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Dollar sales per store and canonical brand from all sales workbooks."""
    return written(spark, folder, "store_sales", analysis(spark, folder).store_sales)


def store_attributes_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Geography and price zone of every store with sales."""
    return written(spark, folder, "stores", analysis(spark, folder).store_attributes)


def complete_brand_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Which stores of multi-sheet workbooks have sales on every brand sheet."""
    return analysis(spark, folder).workbooks.store_completeness()


def store_assignment_load(spark: SparkSession, folder: str) -> DataFrame:
    """The store-to-planogram list without incomplete rows or repeats."""
    return written(spark, folder, "store_planogram", store_assignments(RawInputs(spark, folder).store_pogs))


# metrics ----------------------------------------------------------------------
def store_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's share of its store's dollar sales."""
    return analysis(spark, folder).sales_share


def store_planogram_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store brand sales and shares under every planogram the store follows."""
    a = analysis(spark, folder)
    return _store_planogram_sales(a.sales_share, a.assignments)


def brand_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Dense store-by-planogram-by-brand sales, space, shares, index and dollars per inch."""
    return written(spark, folder, "brand_metrics", analysis(spark, folder).brand_metrics)


def store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total dollar sales and linear space of each store row."""
    return metrics.store_totals(analysis(spark, folder).frame)


def priority_over_indexed_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows where the priority brand's index is at least the over threshold."""
    a = analysis(spark, folder)
    c = a.config
    return metrics.over_indexed_rows(a.frame, c.priority_brand, c.over_threshold, c.index_decimals)


def under_indexed_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows and brands whose index is at most the under threshold."""
    a = analysis(spark, folder)
    return metrics.under_indexed(a.brand_metrics, a.config.under_threshold, a.config.index_decimals)


def fair_index_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows and brands with an index strictly between the thresholds and sales above a floor."""
    a = analysis(spark, folder)
    c = a.config
    return metrics.fair_index(a.brand_metrics, c.under_threshold, c.over_threshold, FAIR_INDEX_MIN_SALES, c.index_decimals)


def unplaced_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assignments that never reach the metrics, with the reason."""
    a = analysis(spark, folder)
    return metrics.unplaced_assignments(a.assignments, a.brand_space, a.sales_share)


# recommendations --------------------------------------------------------------
def donor_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort, donor flag, share gap and freed space per metrics row (cohort rule)."""
    return recommend.donor_reallocation(analysis(spark, folder).reallocation("cohort"))


def freed_space_donor_mode(spark: SparkSession, folder: str) -> DataFrame:
    """As donor_reallocation, a brand freeing space only where it donates."""
    return recommend.donor_reallocation(analysis(spark, folder).reallocation("donor"))


def freed_space_share_gap_mode(spark: SparkSession, folder: str) -> DataFrame:
    """As donor_reallocation, a donor freeing total space times its share gap."""
    return recommend.donor_reallocation(analysis(spark, folder).reallocation("share_gap"))


def top_index_brand(spark: SparkSession, folder: str) -> DataFrame:
    """The brand with the highest index in each store row."""
    a = analysis(spark, folder)
    return recommend.top_index_brand(a.frame, a.config)


def store_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended brand, inches to move and dollar opportunity per cohort store row."""
    recs = analysis(spark, folder).recommendations("cohort")
    return written(spark, folder, "store_recommendation", recommend.store_recommendation(recs))


def store_recommendation_donor_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Store recommendation with space freed only by brands donating in the store row."""
    return recommend.store_recommendation(analysis(spark, folder).recommendations("donor"))


def store_recommendation_share_gap_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Store recommendation with space freed in proportion to each donor's share gap."""
    return recommend.store_recommendation(analysis(spark, folder).recommendations("share_gap"))


def opportunity_totals_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Inches to move and dollar opportunity per cohort under each freed-space rule."""
    a = analysis(spark, folder)
    return recommend.opportunity_totals_by_mode({m: a.recommendations(m) for m in ("cohort", "donor", "share_gap")})


def cohort_store_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows and stores in the priority cohort, the fallback cohort and neither."""
    a = analysis(spark, folder)
    return recommend.cohort_store_counts(a.frame, a.config)


def opportunity_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows, inches to move and dollar opportunity by geography and recommended brand."""
    return recommend.opportunity_by_geography(analysis(spark, folder).recommendations("cohort"))


def donor_counts_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """How often each brand donates in each cohort and how many inches it frees."""
    return recommend.donor_counts_by_cohort(donor_reallocation(spark, folder))


# shelf resets -----------------------------------------------------------------
def store_space_moves(spark: SparkSession, folder: str) -> DataFrame:
    """The inches that each brand gives up in a store row, and the brand that receives them."""
    return resets.space_moves(analysis(spark, folder).recommendations("cohort"))


def shelf_reset_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Reset job: writes the space moves and each brand's shelf before and after them; returns the shelves."""
    from shelfspark.plans.jobs import new_output, run_shelf_reset

    return run_shelf_reset(analysis(spark, folder), new_output(spark, "shelf_reset", folder))["shelves"]


def best_planogram_version(spark: SparkSession, folder: str) -> DataFrame:
    """For each store row, the planogram of the same name whose brand space fits the store's sales best."""
    a = analysis(spark, folder)
    return versions.best_versions(a.frame, a.assignments, a.brand_space, a.brand_table.scalar())


def reset_priority_list(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows of each geography by dollar opportunity, with running totals."""
    return resets.reset_priorities(analysis(spark, folder).recommendations("cohort"))


# audits -----------------------------------------------------------------------
def space_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand, how strongly sales rise with shelf space across stores."""
    return audits.space_elasticity(analysis(spark, folder).brand_metrics)


def item_store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many planograms and stores shelve each listed item, and with how many facings."""
    a = analysis(spark, folder)
    return audits.item_store_coverage(a.listing_lines, a.assignments)


def printed_width_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Item master widths that are missing or contradict printed ones, and the shelf inches this hides."""
    a = analysis(spark, folder)
    return audits.printed_width_audit(planograms.printed_lines(a.inputs.pog_words, a.inputs.layout.planograms), a.item_master)


def workbook_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's stated category total against the sum of its brand sheets."""
    return audits.workbook_total_check(analysis(spark, folder).workbooks.body_rows())


# ad hoc lookups ---------------------------------------------------------------
def stores_in_state(spark: SparkSession, folder: str) -> DataFrame:
    """Store list rows of one state, ignoring case."""
    return lookups.rows_with_state(RawInputs(spark, folder).store_pogs, LOOKUP_STATE)


def item_description_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Item master rows whose description starts with a prefix, ignoring case."""
    return lookups.description_starts_with(RawInputs(spark, folder).item_dims, LOOKUP_DESCRIPTION_PREFIX)


def total_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total dollar sales over all stores and brands."""
    return lookups.total_sales(analysis(spark, folder).store_sales)


def count_high_sales_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stores whose total dollar sales exceed a threshold."""
    return lookups.count_stores_above(analysis(spark, folder).store_sales, HIGH_SALES_THRESHOLD)


def store_sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width bins of store total dollar sales."""
    return lookups.store_total_histogram(analysis(spark, folder).store_sales, HISTOGRAM_BINS)


def first_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """The first store list rows by store number, the same on every run."""
    return lookups.first_rows_by_store(RawInputs(spark, folder).store_pogs, FIRST_ROWS)


# segmentation -----------------------------------------------------------------
SILHOUETTE_SAMPLE_SIZE = 20000


def segmentation(spark: SparkSession, folder: str, variant: str = "pca"):
    from shelfspark.plans.segmentation import Segmentation

    return Segmentation(analysis(spark, folder), variant)


def share_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per store row, the sales-share vector segmentation works on."""
    return segmentation(spark, folder).features


def minmax_scaled_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Sales shares scaled to [0, 1] per brand across store rows."""
    from shelfspark.operators.segment import minmax_long

    a = analysis(spark, folder)
    return minmax_long(segmentation(spark, folder).features, a.brands)


def pca_variance_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative percent of variance explained by successive principal components."""
    from shelfspark.operators.segment import variance_curve

    return variance_curve(segmentation(spark, folder).pca, spark)


def pca_store_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Two principal-component scores of each store row."""
    return segmentation(spark, folder).scores


def kmeans_sse_curve(spark: SparkSession, folder: str) -> DataFrame:
    """k-means cost for k = 1..25 on the PCA scores, the elbow marked."""
    return segmentation(spark, folder).sse_curve()


def kmeans_store_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means clusters of the PCA scores at the elbow k, numbered by centroid."""
    return segmentation(spark, folder).cluster_table()


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean silhouette of the k-means store clusters."""
    return segmentation(spark, folder).cluster_silhouette()


def silhouette_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean silhouette of share vectors grouped by geography."""
    from shelfspark.operators.segment import silhouette
    from shelfspark.plans.segmentation import geography_points

    return silhouette(geography_points(analysis(spark, folder))).select("groups", "points", "silhouette")


def silhouette_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Geography silhouette estimated from a hash-chosen sample scored against all points."""
    from shelfspark.operators.segment import hash_sample, silhouette
    from shelfspark.plans.segmentation import geography_points

    points = geography_points(analysis(spark, folder))
    result = silhouette(points, queries=hash_sample(points, SILHOUETTE_SAMPLE_SIZE))
    return result.select(
        "groups", "points", "scored", (F.col("scored") < F.col("points")).alias("sampled"), "silhouette"
    )


def segment_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store segments: two principal components and k-means at the elbow.
    Writes the segments table and a summary row with the chosen k and the
    exact silhouette."""
    from shelfspark.operators.segment import silhouette

    seg = segmentation(spark, folder)
    segments = written(spark, folder, "segments", seg.segments)
    points = segments.select(
        F.col("store_id").alias("k1"), F.col("dbkey").alias("k2"), F.col("cluster").cast("string").alias("grp"),
        F.array("pc1", "pc2").alias("x"),
    )
    score = silhouette(points)
    summary = written(
        spark, folder, "segment_summary",
        score.select(F.lit(seg.k).cast("int").alias("k"), "points", "scored", "silhouette"),
    )
    row = summary.first()
    import logging

    logging.getLogger(__name__).warning("store segments: k = %d, silhouette = %s", row["k"], row["silhouette"])
    return segments


def segment_raw_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Store segments by k-means directly on the sales-share vectors."""
    return segmentation(spark, folder, "raw").segments


def segment_scaled_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Store segments after min-max scaling, two principal components and k-means."""
    return segmentation(spark, folder, "scaled_pca").segments


def geography_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of each geography's stores by themselves, with a number of segments of its own.
    Also writes every geography's cost curve with its knee marked."""
    from shelfspark.operators.group_segments import segment_groups

    a = analysis(spark, folder)
    shares = F.transform("items", lambda x: F.coalesce(x["sales_share"], F.lit(0.0)))
    c = a.config
    vectors = a.frame.select("store_id", "dbkey", "geography", shares.alias("x"))
    return segment_groups(vectors, "geography", len(a.brands), c.n_components, c.k_max, c.seed)[0]


# jobs that write ------------------------------------------------------------
def store_brand_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction job: writes listing lines, brand space, store sales, stores,
    store planogram and brand metrics tables; returns brand metrics as written."""
    from shelfspark.plans.jobs import build_store_brand_tables, new_output

    a = analysis(spark, folder)
    out = new_output(spark, "store_brand_tables", folder)
    return build_store_brand_tables(a, out)["brand_metrics"]


def shelf_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Whole analysis job: metrics, segments, recommendations and the four
    reports written; returns the store recommendation table as written."""
    from shelfspark.plans.jobs import new_output, run_shelf_analysis

    return run_shelf_analysis(analysis(spark, folder), new_output(spark, "shelf_analysis", folder))


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the four reports, each to its own folder; returns rows and columns written per report."""
    from shelfspark.plans.jobs import analysis_reports, export_reports, new_output

    seg = segmentation(spark, folder)
    frames = analysis_reports(seg.analysis, seg.segments)
    return export_reports(frames, new_output(spark, "reports", folder))


def brand_measures_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Wide store table with one '<BRAND> <measure>' column per brand and measure."""
    from shelfspark.plans.jobs import brand_measures_wide as wide

    return wide(analysis(spark, folder))


# The wide table's key columns kept by the column-pattern selection.
WIDE_KEY_COLUMNS = ["store_id", "dbkey", "geography", "price_zone", "state", "pog"]
INDEX_COLUMN_PATTERN = "Index"
TOTAL_COLUMN_PATTERN = "TOTAL"


def brand_columns_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Brand index columns of the wide table: keep names matching 'Index', drop names matching 'TOTAL'."""
    from shelfspark.operators.reshape import select_matching

    wide = brand_measures_wide(spark, folder)
    return select_matching(wide, include=INDEX_COLUMN_PATTERN, exclude=TOTAL_COLUMN_PATTERN, keep=WIDE_KEY_COLUMNS)


def assignment_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Creates a typed assignments table (20-character text), appends the
    store list rows that fit, reports refused rows, and reads the table back."""
    import uuid

    from shelfspark.session import work_path
    from shelfspark.sources.catalog_tables import append_assignments, create_assignment_table

    name = f"store_assignments_{uuid.uuid4().hex[:12]}"
    location = work_path(spark, "assignment_tables", name)
    create_assignment_table(spark, name, location)
    append_assignments(spark, name, store_assignments(RawInputs(spark, folder).store_pogs))
    return spark.table(name).select("store_id", "dbkey", "state", "pog")


def planogram_space_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the planogram word boxes and keeps brand space per planogram
    current; returns the table once all available rows are processed."""
    from shelfspark.plans.jobs import default_output
    from shelfspark.streaming.space_stream import PlanogramSpaceStream

    raw = RawInputs(spark, folder)
    job = PlanogramSpaceStream(spark, default_output(spark, "space_stream/v2", folder), raw.item_dims, raw.brand_aliases)
    return job.run(stream_path(folder, "pog_words"))


def brand_metrics_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Streams all five inputs and merges brand metrics into a kept table by
    key; returns the kept table once all available rows are processed."""
    from shelfspark.plans.jobs import default_output
    from shelfspark.sources.tables import RAW_TABLES
    from shelfspark.streaming.metrics_upsert import BrandMetricsUpsert

    raw = RawInputs(spark, folder)
    schemas = {t: raw.table(t).schema for t in RAW_TABLES}
    job = BrandMetricsUpsert(spark, default_output(spark, "metrics_upsert/v2", folder), schemas, CATEGORY)
    return job.run(folder)


def planogram_extraction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per planogram: listing lines read, lines matched to the item master, brands and total inches."""
    a = analysis(spark, folder)
    return space.planogram_extraction_totals(a.listing_lines, a.linear_space, a.brand_space)


def donor_gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort and donating brand: donor rows and the spread of their share gaps."""
    return recommend.donor_gap_summary(donor_reallocation(spark, folder))
