"""DuckDB restatements of the delivery queries at their default parameters."""

from __future__ import annotations

from stockflow.plans.picking_sql import ROUTED

_ROUTED_NAMED = ROUTED

DAY = _ROUTED_NAMED + """,
day AS (SELECT * FROM routed WHERE delivery_date = DATE '2024-04-15')
"""

DELIVERY_REPORT_SQL = DAY + """
SELECT c.route_no, c.item_id, c.unit_id, c.shop_id, c.is_total, c.stop_seq, c.shop_name, m.item_seq, m.item_code,
       m.item_name, CAST(c.qty AS DECIMAL(28,4)) AS qty
FROM (
  SELECT route_no, item_id, unit_id, shop_id, false AS is_total, stop_seq, shop_name, sum(qty) AS qty
  FROM day GROUP BY route_no, item_id, unit_id, shop_id, stop_seq, shop_name
  UNION ALL
  SELECT route_no, item_id, unit_id, NULL, true, NULL, NULL, sum(qty) FROM day GROUP BY route_no, item_id, unit_id
) c LEFT JOIN material m USING (item_id)
"""

DELIVERY_MATRIX_SQL = DAY + """,
shops AS (SELECT DISTINCT shop_id, stop_seq, coalesce(shop_name, '') || '-' || CAST(stop_seq AS VARCHAR) AS base
          FROM day WHERE route_no = 1),
lab AS (SELECT shop_id, stop_seq,
               CASE WHEN count(*) OVER (PARTITION BY base) > 1 THEN base || '-' || CAST(shop_id AS VARCHAR)
                    ELSE base END AS label FROM shops),
dests AS (SELECT list(label ORDER BY stop_seq, shop_id) AS destinations FROM lab),
cell AS (SELECT item_id, unit_id, label, CAST(sum(qty) AS DECIMAL(28,4)) AS q
         FROM day JOIN lab USING (shop_id) WHERE route_no = 1 GROUP BY ALL)
SELECT c.item_id, c.unit_id, m.item_seq, m.item_name, map_from_entries(list((c.label, c.q))) AS cells,
       CAST(sum(c.q) AS DECIMAL(28,4)) AS total, (SELECT destinations FROM dests) AS destinations
FROM cell c LEFT JOIN material m USING (item_id)
GROUP BY c.item_id, c.unit_id, m.item_seq, m.item_name
"""

MATRIX_TOTALS_SQL = _ROUTED_NAMED + """
SELECT delivery_date, route_no, item_id, unit_id, CAST(sum(qty) AS DECIMAL(28,4)) AS total,
       count(DISTINCT shop_id) AS destinations
FROM routed GROUP BY ALL
"""

DESTINATION_HEADERS_SQL = """
SELECT stop_id, heading, string_split(heading, '-')[1] AS lower,
       CASE WHEN len(string_split(heading, '-')) > 1 THEN string_split(heading, '-')[2] END AS upper
FROM (SELECT stop_id, coalesce(shop_name, '') || '-' || CAST(stop_seq AS VARCHAR) AS heading FROM route_stop)
"""

EXPORT_INDEX_SQL = DAY + """
SELECT CAST(row_number() OVER (ORDER BY route_no) AS INTEGER) AS sheet_no, route_no,
       '车辆号【' || CAST(route_no AS VARCHAR) || '】' AS sheet_name,
       CAST(row_number() OVER (ORDER BY route_no) AS VARCHAR) || '.车辆号【' || CAST(route_no AS VARCHAR) || '】' AS entry
FROM (SELECT DISTINCT route_no FROM day)
"""

SHEET_CAPTIONS_SQL = DAY + """
SELECT route_no, '车辆号【' || CAST(route_no AS VARCHAR) || '】' AS sheet_name,
       '车辆线路号:  ' || CAST(route_no AS VARCHAR) AS route_caption,
       '送货日期:  ' || strftime(DATE '2024-04-15', '%Y-%m-%d') AS date_caption
FROM (SELECT DISTINCT route_no FROM day)
"""
