"""DuckDB restatements of the pick-list queries at their default parameters.

The two-up fold is restated by arithmetic on line numbers (a self-join of
line r with line r + m) rather than the conditional aggregate of the Spark job.
"""

from __future__ import annotations

ROUTED = """
WITH stops AS (
  SELECT s.stop_id, s.route_doc_id, h.org_id, h.bill_no, s.route_no, s.batch_no, s.shop_id, s.shop_name, s.stop_seq
  FROM route_stop s JOIN route_header h ON h.route_doc_id = s.route_doc_id AND h.doc_status = 'C'
),
shop AS (
  SELECT shop_id, route_no, batch_no, stop_id, stop_seq, shop_name FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY route_doc_id DESC, stop_id DESC) AS pick FROM stops
  ) WHERE pick = 1
),
demand AS (SELECT DISTINCT order_line_id, org_id, shop_id, item_id, unit_id, delivery_date, qty
           FROM shop_order WHERE doc_status = 'C'),
routed AS (SELECT d.*, s.route_no, s.batch_no, s.stop_id, s.stop_seq, s.shop_name FROM demand d JOIN shop s USING (shop_id))
"""

ROUTE_LIST_SQL = ROUTED + "SELECT DISTINCT route_no FROM stops"

BATCH_LIST_SQL = ROUTED + """
SELECT '' AS batch UNION ALL SELECT DISTINCT CAST(batch_no AS VARCHAR) FROM stops WHERE batch_no IS NOT NULL
"""

APPROVED_STOPS_SQL = ROUTED + "SELECT * FROM stops"

ROUTE_DEMAND_SQL = ROUTED + "SELECT * EXCLUDE (shop_name) FROM routed"

ROUTE_PICK_TOTALS_SQL = ROUTED + """
SELECT org_id, delivery_date, route_no, item_id, unit_id, CAST(sum(qty) AS DECIMAL(28,4)) AS qty, count(*) AS lines
FROM routed GROUP BY ALL
"""

BATCH_PICK_TOTALS_SQL = ROUTED + """
SELECT org_id, delivery_date, batch_no, false AS is_total, item_id, unit_id, CAST(sum(qty) AS DECIMAL(28,4)) AS qty
FROM routed WHERE batch_no IS NOT NULL GROUP BY org_id, delivery_date, batch_no, item_id, unit_id
UNION ALL
SELECT org_id, delivery_date, NULL, true, item_id, unit_id, CAST(sum(qty) AS DECIMAL(28,4))
FROM routed GROUP BY org_id, delivery_date, item_id, unit_id
"""

ROUTE_LOAD_SUMMARY_SQL = ROUTED + """,
per_unit AS (
  SELECT org_id, delivery_date, route_no, unit_id, count(DISTINCT item_id) AS pick_lines,
         CAST(sum(qty) AS DECIMAL(28,4)) AS qty
  FROM routed GROUP BY ALL
),
loads AS (
  SELECT org_id, delivery_date, route_no, sum(pick_lines) AS pick_lines,
         list(unit_id ORDER BY unit_id NULLS FIRST) AS units, list(qty ORDER BY unit_id NULLS FIRST) AS unit_qty
  FROM per_unit GROUP BY ALL
),
heads AS (
  SELECT org_id, delivery_date, route_no, count(DISTINCT shop_id) AS shops, count(*) AS order_lines
  FROM routed GROUP BY ALL
)
SELECT h.org_id, h.delivery_date, h.route_no, h.shops, h.order_lines, CAST(l.pick_lines AS BIGINT) AS pick_lines,
       l.units, l.unit_qty
FROM heads h JOIN loads l ON h.org_id IS NOT DISTINCT FROM l.org_id
  AND h.delivery_date IS NOT DISTINCT FROM l.delivery_date AND h.route_no IS NOT DISTINCT FROM l.route_no
"""

DELIVERY_SCOPE_SQL = ROUTED + """
SELECT order_line_id, org_id, shop_id, item_id, unit_id, delivery_date, qty, route_no, batch_no
FROM routed WHERE delivery_date = DATE '2024-04-15'
"""

BATCH_TOTALS_DAY = ROUTED + """,
bt AS (
  SELECT org_id, delivery_date, CAST(batch_no AS VARCHAR) AS batch_label, item_id, unit_id, sum(qty) AS qty
  FROM routed WHERE batch_no IS NOT NULL AND delivery_date = DATE '2024-04-15' GROUP BY ALL
  UNION ALL
  SELECT org_id, delivery_date, '总计', item_id, unit_id, sum(qty)
  FROM routed WHERE delivery_date = DATE '2024-04-15' GROUP BY ALL
)
"""

BATCH_LABEL_SQL = BATCH_TOTALS_DAY + """
SELECT org_id, batch_label, item_id, unit_id, CAST(qty AS DECIMAL(28,4)) AS qty FROM bt
"""


def _lines(doc_key: str, source: str) -> str:
    return f"""
SELECT d.*, row_number() OVER (PARTITION BY org_id, delivery_date, {doc_key}
                               ORDER BY m.item_seq NULLS LAST, d.item_id, d.unit_id) AS seq,
       count(*) OVER (PARTITION BY org_id, delivery_date, {doc_key}) AS n
FROM ({source}) d LEFT JOIN material m USING (item_id)
"""


ROUTE_LINES = ROUTED + """,
rl AS (""" + _lines("route_no", """SELECT org_id, delivery_date, route_no, item_id, unit_id,
       CAST(sum(qty) AS DECIMAL(28,4)) AS qty FROM routed WHERE delivery_date = DATE '2024-04-15' GROUP BY ALL""") + ")"

TWO_UP_LAYOUT_SQL = ROUTE_LINES + """
SELECT l.org_id, l.route_no, CAST(l.seq AS INTEGER) AS row_no,
       CAST(l.seq AS INTEGER) AS left_seq, l.item_id AS left_item_id, l.unit_id AS left_unit_id, l.qty AS left_qty,
       '' AS left_note,
       CAST(r.seq AS INTEGER) AS right_seq, r.item_id AS right_item_id, r.unit_id AS right_unit_id, r.qty AS right_qty,
       CASE WHEN r.seq IS NOT NULL THEN '' END AS right_note
FROM rl l LEFT JOIN rl r ON r.org_id = l.org_id AND r.route_no = l.route_no AND r.seq = l.seq + CAST(ceil(l.n / 2) AS BIGINT)
WHERE l.seq <= CAST(ceil(l.n / 2) AS BIGINT)
"""


def _documents(lines: str, doc_key: str) -> str:
    return f"""
SELECT l.org_id, l.delivery_date, l.{doc_key}, 'V1.0' AS version, CAST(l.seq AS INTEGER) AS row_no,
       CAST(l.seq AS INTEGER) AS left_seq, l.item_id AS left_item_id, l.unit_id AS left_unit_id, l.qty AS left_qty,
       CAST(r.seq AS INTEGER) AS right_seq, r.item_id AS right_item_id, r.unit_id AS right_unit_id, r.qty AS right_qty
FROM {lines} l LEFT JOIN {lines} r ON r.org_id = l.org_id AND r.{doc_key} = l.{doc_key}
     AND r.seq = l.seq + CAST(ceil(l.n / 2) AS BIGINT)
WHERE l.seq <= CAST(ceil(l.n / 2) AS BIGINT)
"""


ROUTE_PICK_DOCUMENTS_SQL = ROUTE_LINES + _documents("rl", "route_no")

BATCH_LINES = BATCH_TOTALS_DAY + """,
bl AS (""" + _lines("batch_label", "SELECT org_id, delivery_date, batch_label, item_id, unit_id, "
                    "CAST(qty AS DECIMAL(28,4)) AS qty FROM bt") + ")"

BATCH_PICK_DOCUMENTS_SQL = BATCH_LINES + _documents("bl", "batch_label")

PICK_DOCUMENT_VALIDATION_SQL = BATCH_LINES + """,
rl AS (""" + _lines("route_no", """SELECT org_id, delivery_date, route_no, item_id, unit_id,
       sum(qty) AS qty FROM routed WHERE delivery_date = DATE '2024-04-15' GROUP BY ALL""") + """),
al AS (
  SELECT 'route' AS doc_type, org_id, delivery_date, CAST(route_no AS VARCHAR) AS doc_key, seq, item_id, unit_id FROM rl
  UNION ALL
  SELECT 'batch', org_id, delivery_date, batch_label, seq, item_id, unit_id FROM bl
)
SELECT DISTINCT doc_type, org_id, delivery_date, doc_key, CAST(NULL AS INTEGER) AS line_seq, CAST(NULL AS BIGINT) AS item_id,
       CAST(NULL AS BIGINT) AS unit_id, 'missing_org' AS problem FROM al WHERE org_id IS NULL
UNION ALL
SELECT DISTINCT doc_type, org_id, delivery_date, doc_key, NULL, NULL, NULL, 'missing_date' FROM al WHERE delivery_date IS NULL
UNION ALL
SELECT doc_type, org_id, delivery_date, doc_key, CAST(seq AS INTEGER), item_id, unit_id, 'unknown_item' FROM al
WHERE item_id NOT IN (SELECT item_id FROM material)
UNION ALL
SELECT doc_type, org_id, delivery_date, doc_key, CAST(seq AS INTEGER), item_id, unit_id, 'unknown_unit' FROM al
WHERE unit_id NOT IN (SELECT unit_id FROM material)
"""

PICK_STOCK_CHECK_SQL = ROUTED + """,
d AS (
  SELECT r.org_id, r.delivery_date, r.item_id, coalesce(sum(qty) FILTER (WHERE r.unit_id = m.unit_id), 0) AS demand_qty,
         count(*) FILTER (WHERE r.unit_id IS DISTINCT FROM m.unit_id) AS uncompared_lines
  FROM routed r LEFT JOIN material m USING (item_id) GROUP BY ALL
),
mv AS (SELECT DISTINCT movement_id, org_id, item_id, move_date, direction * qty AS q FROM movement),
s AS (
  SELECT d.*, coalesce(sum(q), 0) AS on_hand
  FROM d LEFT JOIN mv ON mv.org_id = d.org_id AND mv.item_id = d.item_id AND move_date < delivery_date GROUP BY ALL
)
SELECT org_id, delivery_date, item_id, CAST(demand_qty AS DECIMAL(28,4)) AS demand_qty, uncompared_lines,
       CAST(on_hand AS DECIMAL(38,4)) AS on_hand,
       CAST(greatest(demand_qty - greatest(on_hand, 0), 0) AS DECIMAL(28,4)) AS short_qty
FROM s
"""

PICK_LIST_CORRECTIONS_SQL = ROUTED + """,
revised AS (SELECT DISTINCT c.order_line_id, c.revision, c.qty, c.changed_at < o.delivery_date AS early
            FROM shop_order_change c JOIN shop_order o USING (order_line_id) WHERE c.doc_status = 'C'),
latest AS (SELECT order_line_id, qty FROM revised QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY revision DESC) = 1),
early AS (SELECT order_line_id, qty FROM revised WHERE early
          QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY revision DESC) = 1),
late AS (SELECT DISTINCT order_line_id FROM shop_order WHERE entered_at >= delivery_date),
lines AS (
  SELECT r.*, CASE WHEN late.order_line_id IS NOT NULL THEN 0 ELSE coalesce(early.qty, r.qty) END AS published,
    coalesce(latest.qty, r.qty) AS corrected
  FROM routed r LEFT JOIN latest USING (order_line_id) LEFT JOIN early USING (order_line_id) LEFT JOIN late USING (order_line_id)
),
totals AS (
  SELECT org_id, delivery_date, route_no, item_id, unit_id, CAST(sum(published) AS DECIMAL(28,4)) AS published_qty,
    CAST(sum(corrected) AS DECIMAL(28,4)) AS corrected_qty, count(*) FILTER (published <> corrected) AS changed_lines
  FROM lines GROUP BY ALL
)
SELECT *, CASE WHEN published_qty = 0 THEN 'add' WHEN corrected_qty = 0 THEN 'drop' ELSE 'change' END AS action
FROM totals WHERE published_qty <> corrected_qty
"""
