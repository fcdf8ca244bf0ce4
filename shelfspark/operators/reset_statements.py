"""DuckDB SQL that states what shelf resets and the audits of inputs return."""

from __future__ import annotations

from shelfspark.operators.sql_statements import METRICS_CTE, RECOMMEND_CTE
from shelfspark.sources.sql_statements import ASSIGNMENTS_CTE, BRAND_SPACE_CTE, WORKBOOK_CTE, with_ctes

SPACE_MOVES_SQL = with_ctes(RECOMMEND_CTE) + """
SELECT r.store_id, r.dbkey, r.pog, a.brand AS from_brand, r.recommended_brand AS to_brand, a.freed_space AS inches
FROM recs_cohort r JOIN realloc_cohort a USING (store_id, dbkey)
WHERE a.freed_space > 0 AND a.brand <> r.recommended_brand"""

SHELF_RESET_SQL = with_ctes(RECOMMEND_CTE) + """,
_after AS (
  SELECT m.store_id, m.dbkey, m.brand, r.recommended_brand, coalesce(m.space, 0.0) AS space_before,
         CASE WHEN a.freed_space IS NULL THEN coalesce(m.space, 0.0) ELSE 0.0 END
           + CASE WHEN m.brand = r.recommended_brand THEN r.space_allocation ELSE 0.0 END AS space_after,
         m.brand_index AS index_before, m.sales_share
  FROM recs_cohort r JOIN brand_metrics m USING (store_id, dbkey) JOIN realloc_cohort a USING (store_id, dbkey, brand))
SELECT store_id, dbkey, brand, recommended_brand, space_before, space_after, index_before,
       CASE WHEN space_after <> 0 THEN 100 * sales_share / (space_after / sum(space_after) OVER (PARTITION BY store_id, dbkey)) END AS index_after
FROM _after"""

RESET_PRIORITY_SQL = with_ctes(RECOMMEND_CTE) + """,
_ranked AS (
  SELECT store_id, dbkey, geography, recommended_brand, dollar_opportunity, CAST(dollar_opportunity AS DECIMAL(28,2)) AS cents
  FROM recs_cohort WHERE dollar_opportunity > 0)
SELECT store_id, dbkey, geography, recommended_brand, dollar_opportunity,
       CAST(row_number() OVER w AS INTEGER) AS priority, CAST(sum(cents) OVER w AS DOUBLE) AS running_opportunity,
       CAST(sum(cents) OVER w AS DOUBLE) / CAST(sum(cents) OVER (PARTITION BY geography) AS DOUBLE) AS running_share
FROM _ranked
WINDOW w AS (PARTITION BY geography ORDER BY dollar_opportunity DESC, store_id, dbkey ROWS UNBOUNDED PRECEDING)"""

BEST_VERSION_SQL = with_ctes(METRICS_CTE) + """,
_versions AS (SELECT DISTINCT pog, dbkey AS version FROM store_assignments WHERE dbkey IN (SELECT dbkey FROM brand_space)),
_misfits AS (
  SELECT m.store_id, m.dbkey, m.pog, v.version, sum(abs(coalesce(m.sales_share, 0) - coalesce(p.space_share, 0))) / 2 AS misfit
  FROM brand_metrics m JOIN _versions v USING (pog) LEFT JOIN brand_space p ON p.dbkey = v.version AND p.brand = m.brand
  GROUP BY m.store_id, m.dbkey, m.pog, v.version),
_best AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, dbkey ORDER BY round(misfit, 9), version <> dbkey, version) AS rn,
         max(misfit) FILTER (WHERE version = dbkey) OVER (PARTITION BY store_id, dbkey) AS current_misfit
  FROM _misfits)
SELECT store_id, dbkey, pog, current_misfit, version AS best_dbkey, misfit AS best_misfit FROM _best WHERE rn = 1"""

SPACE_ELASTICITY_SQL = with_ctes(METRICS_CTE) + """,
_points AS (SELECT brand, sales, round(space, 6) AS inches, ln(CAST(sales AS DOUBLE)) AS y, ln(space) AS x FROM brand_metrics WHERE sales > 0 AND space > 0)
SELECT brand, count(*) AS store_rows,
       CASE WHEN min(inches) < max(inches) THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN min(inches) < max(inches) AND min(sales) < max(sales) THEN regr_r2(y, x) END AS r_squared
FROM _points GROUP BY brand"""

ITEM_COVERAGE_SQL = with_ctes(BRAND_SPACE_CTE, ASSIGNMENTS_CTE) + """,
_listed AS (SELECT upc, dbkey, coalesce(sum(facings), 0) AS facings FROM listing_lines WHERE upc IS NOT NULL GROUP BY upc, dbkey),
_pairs AS (SELECT DISTINCT store_id, dbkey FROM store_assignments)
SELECT upc, count(DISTINCT dbkey) AS planograms, count(DISTINCT store_id) AS stores,
       coalesce(sum(CASE WHEN store_id IS NOT NULL THEN facings END), 0.0)::DOUBLE AS facings
FROM _listed LEFT JOIN _pairs USING (dbkey) GROUP BY upc"""

PRINTED_WIDTH_SQL = with_ctes(BRAND_SPACE_CTE) + """,
_printed AS (
  SELECT f.cells[list_position(h.header, 'UPC#')] AS upc, f.cells[list_position(h.header, 'Fac...')] AS fac, f.cells[list_position(h.header, 'Width')] AS width
  FROM _firsts f JOIN _headers h USING (file) WHERE f.cells <> h.header),
_lines AS (
  SELECT upc, CASE WHEN regexp_full_match(fac, '[0-9]+(\\.[0-9]+)?|\\.[0-9]+') THEN CAST(fac AS DOUBLE) END AS facings,
         CASE WHEN regexp_full_match(width, '[0-9]+(\\.[0-9]+)?|\\.[0-9]+') THEN CAST(width AS DOUBLE) END AS width
  FROM _printed WHERE upc IS NOT NULL),
_most AS (
  SELECT upc, width AS printed_width FROM (
    SELECT upc, width, row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, width) AS rn FROM _lines WHERE width IS NOT NULL GROUP BY upc, width)
  WHERE rn = 1),
_totals AS (SELECT upc, count(*) AS lines, coalesce(sum(facings), 0) AS facings FROM _lines GROUP BY upc)
SELECT upc, m.width AS master_width, printed_width, lines, facings * (printed_width - coalesce(m.width, 0)) AS hidden_inches
FROM (SELECT DISTINCT upc, width FROM item_master) m JOIN _most USING (upc) JOIN _totals USING (upc)
WHERE m.width IS NULL OR m.width <> printed_width"""

WORKBOOK_TOTAL_SQL = with_ctes(WORKBOOK_CTE) + """,
_stated AS (
  SELECT file, store_id, any_value(brand_sheets) AS brand_sheets, sum(sales) AS stated FROM _multi
  WHERE role = 'total' AND sales IS NOT NULL GROUP BY file, store_id),
_brands AS (SELECT file, store_id, sum(sales) AS sold, count(DISTINCT sheet) AS found FROM _multi WHERE role = 'brand' AND sales IS NOT NULL GROUP BY file, store_id)
SELECT file, store_id, CAST(stated AS DECIMAL(18,2)) AS stated_total, CAST(coalesce(sold, 0) AS DECIMAL(18,2)) AS brand_total,
       CAST(stated - coalesce(sold, 0) AS DECIMAL(18,2)) AS difference, CAST(brand_sheets - coalesce(found, 0) AS INTEGER) AS missing_brands
FROM _stated LEFT JOIN _brands USING (file, store_id)"""
