"""DuckDB SQL that states what the extraction jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names (pog_words, item_dims, sales_sheets, store_pogs,
brand_aliases). The tests compare the Spark jobs with these queries on
small inputs. Shared steps are written once as CTE fragments.
"""

from __future__ import annotations

from shelfspark.sources.layouts import PlanogramLayout

_LAYOUT = PlanogramLayout()
_N_COLS = len(_LAYOUT.column_cuts) + 1
_WORD_COLUMN = "1 + " + " + ".join(f"CAST(x0 >= {s} AS INTEGER)" for s in _LAYOUT.column_cuts)
_KEY_TEXT = "string_split(split_part(regexp_extract({f}, '[^/]*$'), '.', 1), '-')[-1]"


def file_key_sql(file_expr: str) -> str:
    """Planogram key of a file path, as SQL."""
    t = _KEY_TEXT.format(f=file_expr)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,18}}') THEN CAST({t} AS BIGINT) END)"


_DECIMAL = r"[0-9]+(\.[0-9]+)?|\.[0-9]+"
_WIDTH = r"""(?i)([0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?: *(?:in|in\.|inch|inches|"))?"""


def _squeeze(x: str) -> str:
    return f"replace(upper({x}), ' ', '')"


def _word_rows_cte(where: str = "") -> str:
    cells = ", ".join(f"coalesce(max(cell) FILTER (WHERE col = {i}), '')" for i in range(1, _N_COLS + 1))
    return f"""
_tagged AS (
  SELECT file, page, x0, y, text, {_WORD_COLUMN} AS col,
         CASE WHEN y - lag(y) OVER (PARTITION BY file, page ORDER BY y, x0, text) > {_LAYOUT.row_tolerance} THEN 1 ELSE 0 END AS starts
  FROM pog_words {where}),
_numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY file, page ORDER BY y, x0, text
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS row_no
  FROM _tagged),
_cells AS (
  SELECT file, page, row_no, col, string_agg(text, ' ' ORDER BY x0, text) AS cell
  FROM _numbered GROUP BY file, page, row_no, col),
word_rows AS (
  SELECT file, page, row_no, list_value({cells}) AS cells
  FROM _cells GROUP BY file, page, row_no)"""


WORD_ROWS_CTE = _word_rows_cte()

LISTING_LINES_CTE = _word_rows_cte(f"WHERE {file_key_sql('file')} IS NOT NULL") + f""",
_complete AS (SELECT * FROM word_rows WHERE NOT list_contains(cells, '')),
_firsts AS (
  SELECT file, page, row_no, cells FROM (
    SELECT *, row_number() OVER (PARTITION BY file, cells ORDER BY page, row_no) AS rn FROM _complete)
  WHERE rn = 1),
_headers AS (
  SELECT file, cells AS header FROM (
    SELECT *, row_number() OVER (PARTITION BY file ORDER BY page, row_no) AS rn FROM _complete)
  WHERE rn = 1),
_picked AS (
  SELECT f.file, f.page, f.row_no,
         f.cells[list_position(h.header, 'UPC#')] AS upc,
         f.cells[list_position(h.header, 'Fac...')] AS fac,
         f.cells[list_position(h.header, 'Long Description')] AS description
  FROM _firsts f JOIN _headers h USING (file)
  WHERE f.cells <> h.header),
listing_lines AS (
  SELECT file, page, row_no, {file_key_sql('file')} AS dbkey, upc,
         CASE WHEN regexp_full_match(fac, '{_DECIMAL}') THEN CAST(fac AS DOUBLE) END AS facings,
         description
  FROM _picked)"""

ALIASES_CTE = """
_aliases AS (SELECT alias, min(brand) AS brand FROM brand_aliases WHERE alias IS NOT NULL GROUP BY alias)"""


def canonical_sql(x: str, alias_table: str) -> str:
    return f"coalesce({alias_table}.brand, {_squeeze(x)})"


ITEM_MASTER_BODY = f"""
_item_trim AS (SELECT *, regexp_replace(width_text, '^\\s+|\\s+$', '', 'g') AS wt FROM item_dims),
item_master AS (
  SELECT i.upc, {canonical_sql('i.brand', 'a')} AS brand,
         CASE WHEN regexp_full_match(i.wt, '{_WIDTH}') THEN CAST(regexp_extract(i.wt, '^{_WIDTH}', 1) AS DOUBLE) END AS width,
         i.item_desc
  FROM _item_trim i LEFT JOIN _aliases a ON a.alias = {_squeeze('i.brand')})"""

ITEM_MASTER_CTE = ALIASES_CTE + "," + ITEM_MASTER_BODY

BRAND_SPACE_CTE = LISTING_LINES_CTE + "," + ITEM_MASTER_CTE + """,
linear_space AS (
  SELECT l.file, l.page, l.row_no, l.dbkey, l.upc, m.brand, l.facings, m.width, l.facings * m.width AS linear_space
  FROM listing_lines l JOIN item_master m ON l.upc = m.upc),
_brand_space_sum AS (
  SELECT dbkey, brand, coalesce(sum(linear_space), 0.0) AS space
  FROM linear_space WHERE brand IS NOT NULL GROUP BY dbkey, brand),
brand_space AS (
  SELECT dbkey, brand, space,
         CASE WHEN sum(space) OVER (PARTITION BY dbkey) <> 0 THEN space / sum(space) OVER (PARTITION BY dbkey) END AS space_share
  FROM _brand_space_sum)"""

SHEET_ROUTING_CTE = f"""
_sheets AS (
  SELECT file, sheet, min(sheet_no) AS sheet_no, count(*) OVER (PARTITION BY file) AS n_sheets
  FROM sales_sheets GROUP BY file, sheet),
_roles AS (
  SELECT *, CASE WHEN n_sheets = 1 THEN 'long'
                 WHEN contains(upper(sheet), 'INDEX') THEN 'index'
                 WHEN contains(upper(sheet), 'TOTAL') THEN 'total'
                 ELSE 'brand' END AS role
  FROM _sheets),
sheet_routing AS (
  SELECT s.file, s.sheet, CAST(s.sheet_no AS INTEGER) AS sheet_no, s.role,
         CASE WHEN s.role = 'brand' THEN {canonical_sql('s.sheet', 'a')} END AS brand,
         CAST(CASE WHEN s.role = 'long' THEN 0 ELSE 8 END AS INTEGER) AS header_row
  FROM _roles s LEFT JOIN _aliases a ON a.alias = {_squeeze('s.sheet')})"""


def _blank(x: str) -> str:
    return f"(CASE WHEN trim({x}) <> '' THEN trim({x}) END)"


WORKBOOK_BODY = SHEET_ROUTING_CTE + f""",
_layout AS (
  SELECT r.*, h.cells AS header,
         CAST(sum(CASE WHEN r.role = 'brand' THEN 1 ELSE 0 END) OVER (PARTITION BY r.file) AS INTEGER) AS brand_sheets
  FROM sheet_routing r
  LEFT JOIN sales_sheets h ON h.file = r.file AND h.sheet = r.sheet AND h.row_no = r.header_row
  WHERE r.role <> 'index'),
_body_raw AS (
  SELECT DISTINCT s.file, s.sheet, s.cells, l.role, l.brand_sheets, l.brand AS sheet_brand, l.header
  FROM sales_sheets s JOIN _layout l ON s.file = l.file AND s.sheet = l.sheet
  WHERE s.row_no > l.header_row),
_body_cells AS (
  SELECT *,
         {_blank("cells[list_position(header, 'Store Number')]")} AS st,
         {_blank("cells[list_position(header, 'Dollar Sales')]")} AS sa,
         cells[list_position(header, 'Product')] AS pr
  FROM _body_raw),
workbook_body AS (
  SELECT file, sheet, role, brand_sheets, sheet_brand,
         {_blank("cells[list_position(header, 'Geography')]")} AS geography,
         {_blank("cells[list_position(header, 'Price Zone')]")} AS price_zone,
         CASE WHEN regexp_full_match(st, '{_DECIMAL}') THEN CAST(CAST(st AS DECIMAL(38,6)) AS BIGINT) END AS store_id,
         CASE WHEN regexp_full_match(sa, '{_DECIMAL}') THEN CAST(sa AS DECIMAL(18,2)) END AS sales,
         CASE WHEN trim(pr) <> '' THEN pr END AS product,
         CASE WHEN role = 'long' THEN
           len(list_filter(range(1, len(header) + 1),
               lambda i: coalesce(trim(header[i]), '') <> '' AND coalesce(trim(cells[i]), '') = '')) = 0
         END AS long_row_complete
  FROM _body_cells),
_multi AS (SELECT * FROM workbook_body WHERE role IN ('total', 'brand') AND store_id IS NOT NULL),
complete_brand_stores AS (
  SELECT file, store_id, max(brand_sheets) AS brand_sheets,
         CAST(count(DISTINCT CASE WHEN role = 'brand' AND sales IS NOT NULL THEN sheet END) AS INTEGER) AS brands_with_sales,
         bool_or(role = 'total' AND geography IS NOT NULL AND price_zone IS NOT NULL) AS has_attributes
  FROM _multi GROUP BY file, store_id),
_complete_multi AS (
  SELECT m.* FROM _multi m JOIN complete_brand_stores c USING (file, store_id)
  WHERE c.has_attributes AND c.brands_with_sales = c.brand_sheets),
_long AS (
  SELECT b.*, {canonical_sql("string_split(b.product, ' - ')[2]", 'a')} AS brand
  FROM workbook_body b LEFT JOIN _aliases a ON a.alias = {_squeeze("string_split(b.product, ' - ')[2]")}
  WHERE b.role = 'long' AND b.long_row_complete AND b.store_id IS NOT NULL AND b.sales IS NOT NULL
        AND b.product IS NOT NULL AND string_split(b.product, ' - ')[2] IS NOT NULL),
_kept_sales AS (
  SELECT store_id, sheet_brand AS brand, sales FROM _complete_multi WHERE role = 'brand' AND sales IS NOT NULL
  UNION ALL
  SELECT store_id, brand, sales FROM _long),
store_sales AS (
  SELECT store_id, brand, CAST(sum(sales) AS DECIMAL(18,2)) AS sales FROM _kept_sales GROUP BY store_id, brand),
_attr_rows AS (
  SELECT store_id, geography, price_zone FROM _complete_multi
  WHERE role = 'total' AND geography IS NOT NULL AND price_zone IS NOT NULL
  UNION ALL
  SELECT store_id, geography, price_zone FROM _long),
store_attributes AS (
  SELECT store_id, geography, price_zone FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY geography, price_zone) AS rn FROM _attr_rows)
  WHERE rn = 1 AND store_id IN (SELECT store_id FROM store_sales)),
store_sales_share AS (
  SELECT store_id, brand, sales,
         CASE WHEN sum(sales) OVER (PARTITION BY store_id) <> 0
              THEN CAST(sales AS DOUBLE) / CAST(sum(sales) OVER (PARTITION BY store_id) AS DOUBLE) END AS sales_share
  FROM store_sales)"""

WORKBOOK_CTE = ALIASES_CTE + "," + WORKBOOK_BODY

ASSIGNMENTS_CTE = """
store_assignments AS (
  SELECT DISTINCT store_number AS store_id, dbkey, desc9 AS state, pog_name AS pog FROM store_pogs
  WHERE store_number IS NOT NULL AND dbkey IS NOT NULL AND desc9 IS NOT NULL AND pog_name IS NOT NULL)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


POG_WORD_ROWS_SQL = with_ctes(WORD_ROWS_CTE) + "\nSELECT file, page, row_no, cells FROM word_rows"

POG_FILE_KEYS_SQL = f"SELECT file, {file_key_sql('file')} AS dbkey FROM (SELECT DISTINCT file FROM pog_words)"

PLANOGRAM_LISTING_SQL = with_ctes(LISTING_LINES_CTE) + "\nSELECT file, page, row_no, dbkey, upc, facings, description FROM listing_lines"

ITEM_MASTER_SQL = with_ctes(ITEM_MASTER_CTE) + "\nSELECT upc, brand, width, item_desc FROM item_master"

ITEM_WIDTH_LEGACY_SQL = r"""
SELECT upc, width_text,
       CASE WHEN regexp_full_match(regexp_extract(width_text, '(\d+.\d+)', 1), '[0-9]+[.0-9][0-9]+')
            THEN CAST(regexp_extract(width_text, '(\d+.\d+)', 1) AS DOUBLE) END AS width
FROM item_dims"""

SALES_SHEET_ROUTING_SQL = with_ctes(ALIASES_CTE, SHEET_ROUTING_CTE) + (
    "\nSELECT file, sheet, sheet_no, role, brand, header_row FROM sheet_routing"
)

SALES_WORKBOOK_INGEST_SQL = with_ctes(WORKBOOK_CTE) + "\nSELECT store_id, brand, sales FROM store_sales"

STORE_ATTRIBUTES_SQL = with_ctes(WORKBOOK_CTE) + "\nSELECT store_id, geography, price_zone FROM store_attributes"

COMPLETE_BRAND_STORES_SQL = with_ctes(WORKBOOK_CTE) + """
SELECT file, store_id, brand_sheets, brands_with_sales, has_attributes,
       has_attributes AND brands_with_sales = brand_sheets AS complete
FROM complete_brand_stores"""

PRODUCT_BRAND_SQL = with_ctes(ALIASES_CTE) + f""",
_single AS (SELECT file FROM sales_sheets GROUP BY file HAVING count(DISTINCT sheet) = 1),
_hdr AS (SELECT s.file, s.sheet, s.cells AS header FROM sales_sheets s JOIN _single USING (file) WHERE s.row_no = 0),
_labels AS (
  SELECT DISTINCT s.cells[list_position(h.header, 'Product')] AS product
  FROM sales_sheets s JOIN _hdr h ON s.file = h.file AND s.sheet = h.sheet
  WHERE s.row_no > 0)
SELECT l.product, CASE WHEN string_split(l.product, ' - ')[2] IS NOT NULL
                       THEN {canonical_sql("string_split(l.product, ' - ')[2]", 'a')} END AS brand
FROM _labels l LEFT JOIN _aliases a ON a.alias = {_squeeze("string_split(l.product, ' - ')[2]")}
WHERE trim(l.product) <> ''"""

STORE_ASSIGNMENT_SQL = with_ctes(ASSIGNMENTS_CTE) + "\nSELECT store_id, dbkey, state, pog FROM store_assignments"

STORES_IN_STATE_SQL = "SELECT * FROM store_pogs WHERE lower(desc9) = lower('nc')"

ITEM_DESCRIPTION_PREFIX_SQL = "SELECT * FROM item_dims WHERE starts_with(lower(item_desc), lower('hill'))"

FIRST_ASSIGNMENTS_SQL = """
SELECT * FROM store_pogs WHERE store_number IS NOT NULL
ORDER BY store_number NULLS LAST, dbkey NULLS LAST, desc9 NULLS LAST, pog_name NULLS LAST LIMIT 10"""

TOTAL_STORE_SALES_SQL = with_ctes(WORKBOOK_CTE) + "\nSELECT CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales FROM store_sales"

COUNT_HIGH_SALES_STORES_SQL = with_ctes(WORKBOOK_CTE) + """
SELECT CAST(count(*) FILTER (WHERE total > 100000) AS BIGINT) AS stores
FROM (SELECT store_id, sum(sales) AS total FROM store_sales GROUP BY store_id)"""

STORE_SALES_HISTOGRAM_SQL = with_ctes(WORKBOOK_CTE) + """,
_v AS (SELECT CAST(sum(sales) AS DOUBLE) AS v FROM store_sales GROUP BY store_id),
_r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
              CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM _v HAVING count(*) > 0),
_w AS (SELECT lo, (hi - lo) / 5 AS w FROM _r),
_bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * w AS lower, lo + b * w AS upper FROM _w, range(1, 6) t(b)),
_binned AS (
  SELECT 1 + CAST(v >= lo + 1 * w AS INTEGER) + CAST(v >= lo + 2 * w AS INTEGER)
           + CAST(v >= lo + 3 * w AS INTEGER) + CAST(v >= lo + 4 * w AS INTEGER) AS bin
  FROM _v, _w)
SELECT b.bin, b.lower, b.upper, CAST(count(x.bin) AS BIGINT) AS stores
FROM _bins b LEFT JOIN _binned x ON x.bin = b.bin GROUP BY b.bin, b.lower, b.upper"""

CANONICAL_BRANDS_SQL = with_ctes(ALIASES_CTE, SHEET_ROUTING_CTE) + f""",
_single AS (SELECT file FROM sales_sheets GROUP BY file HAVING count(DISTINCT sheet) = 1),
_hdr AS (SELECT s.file, s.sheet, s.cells AS header FROM sales_sheets s JOIN _single USING (file) WHERE s.row_no = 0),
_labels AS (
  SELECT DISTINCT s.cells[list_position(h.header, 'Product')] AS product
  FROM sales_sheets s JOIN _hdr h ON s.file = h.file AND s.sheet = h.sheet WHERE s.row_no > 0),
_raw AS (
  SELECT DISTINCT 'item' AS source, brand AS raw_brand FROM item_dims WHERE brand IS NOT NULL
  UNION SELECT DISTINCT 'sheet', sheet FROM sheet_routing WHERE role = 'brand'
  UNION SELECT DISTINCT 'product', string_split(product, ' - ')[2] FROM _labels
        WHERE trim(product) <> '' AND string_split(product, ' - ')[2] IS NOT NULL)
SELECT r.source, r.raw_brand, {canonical_sql('r.raw_brand', 'a')} AS brand
FROM _raw r LEFT JOIN _aliases a ON a.alias = {_squeeze('r.raw_brand')}"""

ASSIGNMENT_TABLE_APPEND_SQL = with_ctes(ASSIGNMENTS_CTE) + """
SELECT store_id, dbkey, state, pog FROM store_assignments WHERE length(state) <= 20 AND length(pog) <= 20"""
