"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state directly.

Each statement reads the input tables as views under their own names and returns the same
columns as the job. The tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

SCAN_CATALOGS = """
SELECT upload_id, any_value(file_id) AS file_id, any_value(supplier_id) AS supplier_id,
       CASE WHEN lower(any_value(extension)) IN ('xlsx', 'csv') THEN lower(any_value(extension)) END AS format,
       lower(any_value(extension)) IN ('xlsx', 'csv') IS TRUE AS accepted,
       CASE WHEN lower(any_value(extension)) IN ('xlsx', 'csv') THEN NULL
            WHEN any_value(extension) IS NULL THEN 'Formato no soportado: '
            ELSE 'Formato no soportado: .' || any_value(extension) END AS error
FROM catalog_files GROUP BY upload_id
"""

LATEST_CATALOG_VERSIONS = """
WITH u AS (SELECT DISTINCT * FROM catalog_files)
SELECT supplier_id, file_name,
       arg_max(file_id, (uploaded_at, upload_id)) AS file_id,
       arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id,
       max(uploaded_at) AS uploaded_at,
       count(DISTINCT upload_id)::BIGINT AS versions,
       min(uploaded_at) AS first_uploaded_at
FROM u GROUP BY supplier_id, file_name
"""

SCAN_WORKBOOKS = """
WITH r AS (
  SELECT file_id, sheet_idx, sheet_name, row_idx, width, cells,
         len(list_filter(cells, lambda c: c IS NOT NULL)) AS filled
  FROM sheet_rows)
SELECT file_id, sheet_idx, any_value(sheet_name) AS sheet_name,
       count(*) FILTER (WHERE NOT (width = 0 AND len(cells) = 0))::BIGINT AS rows,
       count(*) FILTER (WHERE filled > 0)::BIGINT AS filled_rows,
       sum(filled)::BIGINT AS cells, max(width) AS width, sum(filled) = 0 AS empty,
       min(row_idx) FILTER (WHERE filled > 0) AS first_row,
       max(row_idx) FILTER (WHERE filled > 0) AS last_row
FROM r GROUP BY file_id, sheet_idx
"""

SCAN_CELL_STYLES = """
SELECT file_id, sheet_idx, row_idx, col_idx, coalesce(bold, false) AS bold,
       CASE WHEN fill_color IS NULL OR fill_color = '' OR fill_color = '00000000' THEN NULL ELSE upper(fill_color) END AS fill_color,
       border_bottom, font_size, font_color,
       coalesce(bold, false) OR (fill_color IS NOT NULL AND fill_color <> '' AND fill_color <> '00000000') OR coalesce(border_bottom, false) AS has_style
FROM cell_styles
"""

DISTINCT_CELLS = """
SELECT DISTINCT u.c.kind AS kind, u.c.text AS text, u.c.num AS num
FROM sheet_rows, unnest(cells) AS u(c) WHERE u.c IS NOT NULL
"""

NORM_EAN = f"""
WITH c AS ({DISTINCT_CELLS}),
d AS (
  SELECT kind, text, num,
         CASE WHEN kind = 'num' THEN CAST(CAST(trunc(abs(num)) AS DECIMAL(38, 0)) AS VARCHAR)
              WHEN kind = 'bool' THEN NULL
              ELSE regexp_replace(text, '[^0-9]', '', 'g') END AS digits
  FROM c)
SELECT kind, text, num, nullif(digits, '') AS ean FROM d
"""

NORM_BOX_QUANTITY = f"""
WITH c AS ({DISTINCT_CELLS})
SELECT kind, text, num,
       CASE WHEN kind = 'num' AND num = trunc(num) THEN CAST(num AS BIGINT)
            WHEN kind = 'num' AND num > 0 THEN CAST(trunc(num) AS BIGINT)
            WHEN kind = 'num' THEN NULL
            WHEN kind = 'bool' THEN CAST(num AS BIGINT)
            ELSE TRY_CAST(nullif(regexp_replace(text, '[^0-9]', '', 'g'), '') AS BIGINT) END AS cantidad_por_caja
FROM c
"""

EAN_CHECKSUM = f"""
WITH c AS ({NORM_EAN}),
e AS (SELECT DISTINCT ean FROM c WHERE ean IS NOT NULL)
SELECT ean,
       CASE WHEN NOT regexp_full_match(ean, '[0-9]{{13}}') THEN false ELSE
         CAST(substr(ean, 13, 1) AS INTEGER) = (10 - (
           CAST(substr(ean, 1, 1) AS INTEGER) + 3 * CAST(substr(ean, 2, 1) AS INTEGER) +
           CAST(substr(ean, 3, 1) AS INTEGER) + 3 * CAST(substr(ean, 4, 1) AS INTEGER) +
           CAST(substr(ean, 5, 1) AS INTEGER) + 3 * CAST(substr(ean, 6, 1) AS INTEGER) +
           CAST(substr(ean, 7, 1) AS INTEGER) + 3 * CAST(substr(ean, 8, 1) AS INTEGER) +
           CAST(substr(ean, 9, 1) AS INTEGER) + 3 * CAST(substr(ean, 10, 1) AS INTEGER) +
           CAST(substr(ean, 11, 1) AS INTEGER) + 3 * CAST(substr(ean, 12, 1) AS INTEGER)) % 10) % 10
       END AS valid
FROM e
"""

STREAM_UPLOAD_INTAKE = """
WITH u AS (SELECT DISTINCT * FROM catalog_files)
SELECT CAST(uploaded_at AS DATE) AS upload_day,
       count(*)::BIGINT AS uploads,
       count(*) FILTER (WHERE received_at > uploaded_at + INTERVAL 24 HOURS)::BIGINT AS late_uploads,
       count(*) FILTER (WHERE lower(extension) IN ('xlsx', 'csv'))::BIGINT AS accepted_uploads,
       sum(size_bytes)::BIGINT AS total_bytes
FROM u GROUP BY 1
"""

# White space as Python's str.strip() sees it, for RE2.
_WS = r"\s\p{Z}\x0b\x1c-\x1f\x85"

CELL_TYPES = rf"""
WITH c AS (SELECT DISTINCT u.c.kind AS kind, u.c.text AS text, u.c.num AS num FROM sheet_rows, unnest(cells) AS u(c)),
s AS (SELECT kind, text, num, regexp_replace(text, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS t FROM c)
SELECT kind, text, num,
  CASE WHEN kind IS NULL THEN 'empty'
       WHEN kind = 'bool' THEN 'boolean'
       WHEN kind = 'num' THEN 'number'
       WHEN kind = 'date' THEN 'date'
       WHEN coalesce(t, '') = '' THEN 'empty'
       WHEN regexp_full_match(t, '#[\p{{L}}\p{{N}}_]+!?') THEN 'error'
       WHEN regexp_full_match(t, '\p{{Nd}}{{1,2}}[/-]\p{{Nd}}{{1,2}}[/-]\p{{Nd}}{{2,4}}') THEN 'date'
       WHEN regexp_full_match(t, '[+-]?\p{{Nd}}{{1,3}}(\.\p{{Nd}}{{3}})*(,\p{{Nd}}+)?')
         OR regexp_full_match(t, '[+-]?\p{{Nd}}{{1,3}}(,\p{{Nd}}{{3}})*(\.\p{{Nd}}+)?')
         OR regexp_full_match(t, '[+-]?\p{{Nd}}+([.,]\p{{Nd}}+)?')
         OR regexp_full_match(t, '\$?\p{{Nd}}+([.,]\p{{Nd}}+)?')
         OR regexp_full_match(t, '\p{{Nd}}+([.,]\p{{Nd}}+)?%') THEN 'number'
       WHEN lower(t) IN ('true', 'yes', 'sí', 'si', '1', 'false', 'no', '0') THEN 'boolean'
       WHEN starts_with(t, '=') THEN 'formula'
       ELSE 'text' END AS cell_type
FROM s
"""

NORM_PRICE = rf"""
WITH c AS ({DISTINCT_CELLS}),
s AS (SELECT kind, text, num,
             regexp_replace(regexp_replace(text, '^[{_WS}]+|[{_WS}]+$', '', 'g'), '[{_WS}]|U|\$', '', 'g') AS t FROM c),
u AS (SELECT kind, text, num,
             CASE WHEN contains(t, ',') AND contains(t, '.')
                    THEN replace(regexp_extract(t, '^(.*),([^,]*)$', 1), '.', '') || '.' || regexp_extract(t, '^(.*),([^,]*)$', 2)
                  WHEN contains(t, ',') THEN replace(t, ',', '.')
                  ELSE t END AS t2 FROM s),
v AS (SELECT kind, text, num, regexp_replace(t2, '[^0-9.\-]', '', 'g') AS t3 FROM u)
SELECT kind, text, num,
       CASE WHEN kind IN ('num', 'bool') THEN num
            WHEN regexp_full_match(t3, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(t3 AS DOUBLE) END AS amount
FROM v
"""

NORM_VAT = rf"""
WITH c AS ({DISTINCT_CELLS}),
s AS (SELECT kind, text, num,
             regexp_replace(
               replace(regexp_replace(regexp_replace(text, '^[{_WS}]+|[{_WS}]+$', '', 'g'), '%$', ''), ',', '.'),
               '^[{_WS}]+|[{_WS}]+$', '', 'g') AS t FROM c),
v AS (SELECT kind, text, num,
             CASE WHEN kind IN ('num', 'bool') THEN num
                  WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t AS DOUBLE) END AS x FROM s)
SELECT kind, text, num, CASE WHEN x > 1 THEN x / 100 ELSE x END AS iva FROM v
"""

ORACLE_SQL = {
    "norm_price": NORM_PRICE,
    "norm_vat": NORM_VAT,
    "norm_ean": NORM_EAN,
    "norm_box_quantity": NORM_BOX_QUANTITY,
    "ean_checksum": EAN_CHECKSUM,
    "stream_upload_intake": STREAM_UPLOAD_INTAKE,
    "scan_catalogs": SCAN_CATALOGS,
    "latest_catalog_versions": LATEST_CATALOG_VERSIONS,
    "scan_workbooks": SCAN_WORKBOOKS,
}
