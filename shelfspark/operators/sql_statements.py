"""DuckDB SQL that states what the metrics, recommendation and report jobs return.

Built on the extraction CTEs; the raw tables are registered as views under
their own names. Parameters are those of the nut-butter category analysis:
priority brand HILLCREST, protected brand GOLDENACRE, thresholds 120 and 80,
indexes compared after rounding to 9 decimals.
"""

from __future__ import annotations

from shelfspark.sources.sql_statements import (
    ASSIGNMENTS_CTE,
    BRAND_SPACE_CTE,
    WORKBOOK_BODY,
    WORKBOOK_CTE,
    with_ctes,
)

PRIORITY = "HILLCREST"
PROTECTED = "GOLDENACRE"
OVER = 120
UNDER = 80
DECIMALS = 9

LINEAR_SPACE_SQL = with_ctes(BRAND_SPACE_CTE) + """
SELECT file, page, row_no, dbkey, upc, brand, facings, width, linear_space FROM linear_space"""

BRAND_SPACE_SQL = with_ctes(BRAND_SPACE_CTE) + "\nSELECT dbkey, brand, space, space_share FROM brand_space"

LINES_WITHOUT_MASTER_SQL = with_ctes(BRAND_SPACE_CTE) + """
SELECT file, page, row_no, dbkey, upc, description FROM listing_lines
WHERE upc IS NULL OR upc NOT IN (SELECT upc FROM item_dims WHERE upc IS NOT NULL)"""

STORE_SALES_SHARE_SQL = with_ctes(WORKBOOK_CTE) + "\nSELECT store_id, brand, sales, sales_share FROM store_sales_share"

STORE_PLANOGRAM_SALES_SQL = with_ctes(WORKBOOK_CTE, ASSIGNMENTS_CTE) + """
SELECT s.store_id, p.dbkey, s.brand, s.sales, s.sales_share
FROM store_sales_share s JOIN (SELECT DISTINCT store_id, dbkey FROM store_assignments) p USING (store_id)"""

METRICS_CTE = BRAND_SPACE_CTE + "," + WORKBOOK_BODY + "," + ASSIGNMENTS_CTE + """,
_store_rows AS (
  SELECT store_id, dbkey, state, pog FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, dbkey ORDER BY state, pog) AS rn FROM store_assignments)
  WHERE rn = 1
    AND store_id IN (SELECT store_id FROM store_sales_share)
    AND dbkey IN (SELECT dbkey FROM brand_space)),
_brands AS (
  SELECT brand FROM store_sales_share WHERE brand IS NOT NULL
  UNION SELECT brand FROM brand_space WHERE brand IS NOT NULL),
brand_metrics AS (
  SELECT r.store_id, r.dbkey, b.brand, attr.geography, attr.price_zone, r.state, r.pog,
         s.sales, s.sales_share, p.space, p.space_share,
         CASE WHEN p.space_share <> 0 THEN 100.0::DOUBLE * s.sales_share / p.space_share END AS brand_index,
         CASE WHEN p.space <> 0 THEN CAST(s.sales AS DOUBLE) / p.space END AS dollars_per_inch
  FROM _store_rows r CROSS JOIN _brands b
  LEFT JOIN store_sales_share s ON s.store_id = r.store_id AND s.brand = b.brand
  LEFT JOIN brand_space p ON p.dbkey = r.dbkey AND p.brand = b.brand
  LEFT JOIN store_attributes attr ON attr.store_id = r.store_id),
_store_info AS (SELECT DISTINCT store_id, dbkey, geography, price_zone, state, pog FROM brand_metrics),
_cohort AS (
  SELECT i.store_id, i.dbkey,
         CASE WHEN round(m.brand_index, {d}) >= {over} THEN 'priority'
              WHEN round(m.brand_index, {d}) < {over} THEN 'fallback' END AS cohort
  FROM _store_info i LEFT JOIN brand_metrics m
    ON m.store_id = i.store_id AND m.dbkey = i.dbkey AND m.brand = '{priority}'),
_flags AS (
  SELECT m.*, c.cohort,
         coalesce(m.brand NOT IN ('{priority}', '{protected}') AND round(m.brand_index, {d}) <= {under}, false) AS is_donor
  FROM brand_metrics m JOIN _cohort c USING (store_id, dbkey)),
_cohort_donors AS (SELECT DISTINCT cohort, brand FROM _flags WHERE is_donor AND cohort IS NOT NULL),
store_totals AS (
  SELECT store_id, dbkey, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,2)) AS total_sales,
         coalesce(sum(space), 0.0) AS total_space
  FROM brand_metrics GROUP BY store_id, dbkey),
top_index_brand AS (
  SELECT store_id, dbkey, brand AS top_brand, k AS top_index FROM (
    SELECT store_id, dbkey, brand, round(coalesce(brand_index, 0.0), {d}) AS k,
           row_number() OVER (PARTITION BY store_id, dbkey ORDER BY round(coalesce(brand_index, 0.0), {d}) DESC, brand) AS rn
    FROM brand_metrics)
  WHERE rn = 1)""".format(d=DECIMALS, over=OVER, under=UNDER, priority=PRIORITY, protected=PROTECTED)


def _freed(mode: str) -> str:
    if mode == "cohort":
        return "CASE WHEN d.brand IS NOT NULL THEN coalesce(f.space, 0.0) END"
    if mode == "donor":
        return "CASE WHEN d.brand IS NOT NULL THEN CASE WHEN f.is_donor THEN coalesce(f.space, 0.0) ELSE 0.0 END END"
    return "CASE WHEN d.brand IS NOT NULL THEN t.total_space * CASE WHEN f.is_donor THEN f.space_share - f.sales_share ELSE 0.0 END END"


def _reallocation_cte(mode: str, suffix: str) -> str:
    return f"""
realloc_{suffix} AS (
  SELECT f.store_id, f.dbkey, f.brand, f.cohort, f.is_donor,
         CASE WHEN d.brand IS NOT NULL THEN CASE WHEN f.is_donor THEN f.space_share - f.sales_share ELSE 0.0 END END AS share_gap,
         {_freed(mode)} AS freed_space
  FROM _flags f
  LEFT JOIN _cohort_donors d ON d.cohort = f.cohort AND d.brand = f.brand
  LEFT JOIN store_totals t ON t.store_id = f.store_id AND t.dbkey = f.dbkey),
recs_{suffix} AS (
  SELECT c.store_id, c.dbkey, i.geography, i.pog, c.cohort, r.recommended_brand, a.space_allocation,
         m.dollars_per_inch,
         a.space_allocation * m.dollars_per_inch AS raw_opportunity,
         round_even(100.0::DOUBLE * a.space_allocation * m.dollars_per_inch, 0) / 100.0::DOUBLE AS dollar_opportunity
  FROM _cohort c
  JOIN _store_info i USING (store_id, dbkey)
  JOIN (SELECT c2.store_id, c2.dbkey,
               CASE WHEN c2.cohort = 'priority' THEN '{PRIORITY}' ELSE t2.top_brand END AS recommended_brand
        FROM _cohort c2 JOIN top_index_brand t2 USING (store_id, dbkey)) r USING (store_id, dbkey)
  JOIN (SELECT store_id, dbkey, coalesce(sum(freed_space), 0.0) AS space_allocation
        FROM realloc_{suffix} GROUP BY store_id, dbkey) a USING (store_id, dbkey)
  LEFT JOIN brand_metrics m ON m.store_id = c.store_id AND m.dbkey = c.dbkey AND m.brand = r.recommended_brand
  WHERE c.cohort IS NOT NULL)"""


RECOMMEND_CTE = (
    METRICS_CTE
    + ","
    + _reallocation_cte("cohort", "cohort")
    + ","
    + _reallocation_cte("donor", "donor")
    + ","
    + _reallocation_cte("share_gap", "share_gap")
)

_METRIC_COLS = (
    "store_id, dbkey, brand, geography, price_zone, state, pog, sales, sales_share, space, space_share, "
    "brand_index, dollars_per_inch"
)

BRAND_METRICS_SQL = with_ctes(METRICS_CTE) + f"\nSELECT {_METRIC_COLS} FROM brand_metrics"

STORE_TOTALS_SQL = with_ctes(METRICS_CTE) + "\nSELECT store_id, dbkey, total_sales, total_space FROM store_totals"

PRIORITY_OVER_INDEXED_SQL = with_ctes(METRICS_CTE) + f"""
SELECT store_id, dbkey, geography, pog, brand_index FROM brand_metrics
WHERE brand = '{PRIORITY}' AND round(brand_index, {DECIMALS}) >= {OVER}"""

UNDER_INDEXED_SQL = with_ctes(METRICS_CTE) + f"""
SELECT store_id, dbkey, brand, brand_index FROM brand_metrics WHERE round(brand_index, {DECIMALS}) <= {UNDER}"""

FAIR_INDEX_SQL = with_ctes(METRICS_CTE) + f"""
SELECT store_id, dbkey, brand, sales, brand_index FROM brand_metrics
WHERE round(brand_index, {DECIMALS}) > {UNDER} AND round(brand_index, {DECIMALS}) < {OVER} AND sales > 1000"""

UNPLACED_ASSIGNMENTS_SQL = with_ctes(METRICS_CTE) + """
SELECT store_id, dbkey,
       CASE WHEN dbkey NOT IN (SELECT dbkey FROM brand_space) THEN 'no_space' ELSE 'no_sales' END AS reason
FROM (SELECT DISTINCT store_id, dbkey FROM store_assignments)
WHERE dbkey NOT IN (SELECT dbkey FROM brand_space) OR store_id NOT IN (SELECT store_id FROM store_sales_share)"""

TOP_INDEX_BRAND_SQL = with_ctes(METRICS_CTE) + "\nSELECT store_id, dbkey, top_brand, top_index FROM top_index_brand"


def _realloc_sql(suffix: str) -> str:
    return with_ctes(RECOMMEND_CTE) + f"""
SELECT store_id, dbkey, brand, cohort, is_donor, share_gap, freed_space FROM realloc_{suffix}"""


def _recs_sql(suffix: str) -> str:
    return with_ctes(RECOMMEND_CTE) + f"""
SELECT store_id, dbkey, geography, pog, cohort, recommended_brand, space_allocation, dollars_per_inch,
       dollar_opportunity FROM recs_{suffix}"""


DONOR_REALLOCATION_SQL = _realloc_sql("cohort")
FREED_SPACE_DONOR_MODE_SQL = _realloc_sql("donor")
FREED_SPACE_SHARE_GAP_MODE_SQL = _realloc_sql("share_gap")
STORE_RECOMMENDATION_SQL = _recs_sql("cohort")
STORE_RECOMMENDATION_DONOR_MODE_SQL = _recs_sql("donor")
STORE_RECOMMENDATION_SHARE_GAP_MODE_SQL = _recs_sql("share_gap")

OPPORTUNITY_TOTALS_BY_MODE_SQL = with_ctes(RECOMMEND_CTE) + """,
_all AS (
  SELECT 'cohort' AS mode, * FROM recs_cohort
  UNION ALL SELECT 'donor', * FROM recs_donor
  UNION ALL SELECT 'share_gap', * FROM recs_share_gap),
_grid AS (SELECT * FROM (VALUES ('cohort', 'priority'), ('cohort', 'fallback'), ('donor', 'priority'),
                                ('donor', 'fallback'), ('share_gap', 'priority'), ('share_gap', 'fallback')) g(mode, cohort))
SELECT g.mode, g.cohort, CAST(count(a.store_id) AS BIGINT) AS store_rows,
       coalesce(sum(a.space_allocation), 0.0) AS total_allocation,
       coalesce(round_even(100.0::DOUBLE * sum(a.raw_opportunity), 0) / 100.0::DOUBLE, 0.0) AS total_opportunity
FROM _grid g LEFT JOIN _all a ON a.mode = g.mode AND a.cohort = g.cohort
GROUP BY g.mode, g.cohort"""

COHORT_STORE_COUNTS_SQL = with_ctes(METRICS_CTE) + """,
_grid AS (SELECT * FROM (VALUES ('priority'), ('fallback'), ('none')) g(cohort))
SELECT g.cohort, CAST(count(c.store_id) AS BIGINT) AS store_rows, CAST(count(DISTINCT c.store_id) AS BIGINT) AS stores
FROM _grid g LEFT JOIN (SELECT store_id, dbkey, coalesce(cohort, 'none') AS cohort FROM _cohort) c ON c.cohort = g.cohort
GROUP BY g.cohort"""

OPPORTUNITY_BY_GEOGRAPHY_SQL = with_ctes(RECOMMEND_CTE) + """
SELECT geography, recommended_brand, CAST(count(*) AS BIGINT) AS store_rows,
       sum(space_allocation) AS total_allocation, sum(dollar_opportunity) AS total_opportunity
FROM recs_cohort GROUP BY geography, recommended_brand"""

DONOR_COUNTS_BY_COHORT_SQL = with_ctes(RECOMMEND_CTE) + """
SELECT cohort, brand, CAST(count(*) FILTER (WHERE is_donor) AS BIGINT) AS donor_rows, sum(freed_space) AS freed_total
FROM realloc_cohort WHERE cohort IS NOT NULL GROUP BY cohort, brand HAVING count(*) FILTER (WHERE is_donor) > 0"""

STORE_REPORT_CTE = RECOMMEND_CTE + """,
store_report AS (
  SELECT r.store_id, r.dbkey, m.brand, r.geography, r.pog, r.recommended_brand, r.space_allocation,
         r.dollar_opportunity, m.dollars_per_inch, x.share_gap, x.freed_space
  FROM recs_cohort r
  JOIN brand_metrics m ON m.store_id = r.store_id AND m.dbkey = r.dbkey
  JOIN realloc_cohort x ON x.store_id = m.store_id AND x.dbkey = m.dbkey AND x.brand = m.brand)"""

STORE_REPORT_SQL = with_ctes(STORE_REPORT_CTE) + """
SELECT store_id, dbkey, brand, geography, pog, recommended_brand, space_allocation, dollar_opportunity,
       dollars_per_inch, share_gap, freed_space FROM store_report"""

POG_RECOMMENDATION_SQL = with_ctes(RECOMMEND_CTE) + """
SELECT pog, recommended_brand, CAST(count(*) AS BIGINT) AS store_rows,
       avg(space_allocation) AS avg_space_allocation, avg(dollars_per_inch) AS avg_dollars_per_inch,
       avg(space_allocation) * avg(dollars_per_inch) AS avg_dollar_opportunity
FROM recs_cohort GROUP BY pog, recommended_brand"""

POG_FREED_SPACE_BY_BRAND_SQL = with_ctes(STORE_REPORT_CTE) + """
SELECT pog, recommended_brand, brand, avg(freed_space) AS avg_freed_space
FROM store_report GROUP BY pog, recommended_brand, brand HAVING count(freed_space) > 0"""

BRAND_RANK_SQL = with_ctes(METRICS_CTE) + """
SELECT b.brand, CAST(row_number() OVER (ORDER BY b.brand) AS INTEGER) AS rank,
       CAST(count(*) OVER () AS INTEGER) AS n_brands, b.mean_index
FROM (SELECT m.brand, avg(CASE WHEN c.cohort IS NOT NULL THEN coalesce(m.brand_index, 0.0) END) AS mean_index
      FROM brand_metrics m JOIN _cohort c USING (store_id, dbkey) GROUP BY m.brand) b"""

SHARE_FEATURES_SQL = with_ctes(METRICS_CTE) + """
SELECT store_id, dbkey, list(coalesce(sales_share, 0.0) ORDER BY brand) AS features, list(brand ORDER BY brand) AS brands
FROM brand_metrics GROUP BY store_id, dbkey"""

MINMAX_SCALED_SHARES_SQL = with_ctes(METRICS_CTE) + """,
_s AS (SELECT store_id, dbkey, brand, coalesce(sales_share, 0.0) AS share FROM brand_metrics)
SELECT store_id, dbkey, brand, share,
       CASE WHEN max(share) OVER (PARTITION BY brand) = min(share) OVER (PARTITION BY brand) THEN 0.0
            ELSE (share - min(share) OVER (PARTITION BY brand))
                 / (max(share) OVER (PARTITION BY brand) - min(share) OVER (PARTITION BY brand)) END AS scaled
FROM _s"""

SILHOUETTE_BY_GEOGRAPHY_SQL = with_ctes(METRICS_CTE) + """,
_p AS (SELECT store_id, dbkey, min(geography) AS g, list(coalesce(sales_share, 0.0) ORDER BY brand) AS f
       FROM brand_metrics GROUP BY store_id, dbkey),
_n AS (SELECT g, count(*) AS n FROM _p GROUP BY g),
_d AS (SELECT a.store_id, a.dbkey, a.g AS own, b.g AS other, sum(list_distance(a.f, b.f)) AS total
       FROM _p a JOIN _p b ON NOT (a.store_id = b.store_id AND a.dbkey = b.dbkey) GROUP BY ALL),
_ab AS (
  SELECT p.store_id, p.dbkey, p.g,
         (SELECT d.total / (n.n - 1) FROM _d d JOIN _n n ON n.g = d.other
          WHERE d.store_id = p.store_id AND d.dbkey = p.dbkey AND d.other = p.g) AS a,
         (SELECT min(d.total / n.n) FROM _d d JOIN _n n ON n.g = d.other
          WHERE d.store_id = p.store_id AND d.dbkey = p.dbkey AND d.other <> p.g) AS b,
         (SELECT n FROM _n WHERE _n.g = p.g) AS own_n
  FROM _p p),
_s AS (SELECT CASE WHEN own_n = 1 THEN 0.0 WHEN coalesce(a, 0) = 0 AND coalesce(b, 0) = 0 THEN 0.0
                   ELSE (b - coalesce(a, 0.0)) / greatest(coalesce(a, 0.0), b) END AS s FROM _ab)
SELECT CAST((SELECT count(*) FROM _n) AS INTEGER) AS groups, CAST((SELECT count(*) FROM _p) AS BIGINT) AS points,
       CASE WHEN (SELECT count(*) FROM _n) >= 2 THEN (SELECT avg(s) FROM _s) END AS silhouette"""

PLANOGRAM_EXTRACTION_TOTALS_SQL = with_ctes(BRAND_SPACE_CTE) + """
SELECT r.dbkey, CAST(r.n AS BIGINT) AS listing_lines, CAST(coalesce(m.n, 0) AS BIGINT) AS matched_lines,
       CAST(coalesce(t.brands, 0) AS BIGINT) AS brands, coalesce(t.total_space, 0.0) AS total_space
FROM (SELECT dbkey, count(*) AS n FROM listing_lines GROUP BY dbkey) r
LEFT JOIN (SELECT dbkey, count(*) AS n FROM (SELECT DISTINCT file, page, row_no, dbkey FROM linear_space) GROUP BY dbkey) m
  USING (dbkey)
LEFT JOIN (SELECT dbkey, count(*) AS brands, sum(space) AS total_space FROM brand_space GROUP BY dbkey) t USING (dbkey)"""

DONOR_GAP_SUMMARY_SQL = with_ctes(RECOMMEND_CTE) + """
SELECT cohort, brand, CAST(count(*) AS BIGINT) AS donor_rows, avg(share_gap) AS mean_share_gap,
       min(share_gap) AS min_share_gap, max(share_gap) AS max_share_gap
FROM realloc_cohort WHERE cohort IS NOT NULL AND is_donor GROUP BY cohort, brand"""
