"""DuckDB restatements of the final state of the streaming jobs over the whole tables."""

from __future__ import annotations

from stockflow.plans.masterdata_sql import INGEST_MOVEMENTS_SQL
from stockflow.plans.picking_sql import ROUTE_PICK_TOTALS_SQL

_MV = "WITH mv AS (SELECT DISTINCT * FROM movement)\n"

ON_HAND_STREAM_SQL = _MV + """
SELECT org_id, warehouse_id, item_id, CAST(sum(direction * qty) AS DECIMAL(38,4)) AS on_hand,
       count(DISTINCT movement_id) AS movements, max(move_date) AS last_move_date
FROM mv GROUP BY ALL
"""

NEGATIVE_STOCK_STREAM_SQL = _MV + """
SELECT org_id, warehouse_id, item_id, CAST(sum(direction * qty) AS DECIMAL(38,4)) AS on_hand
FROM mv GROUP BY ALL HAVING sum(direction * qty) < 0
"""

DAILY_OUTBOUND_STREAM_SQL = _MV + """
SELECT org_id, warehouse_id, item_id, move_date, CAST(sum(qty) AS DECIMAL(38,4)) AS out_qty
FROM mv WHERE direction = -1 AND lower(trim(kind)) IN ('issue', 'transfer') GROUP BY ALL
"""

MOVEMENT_INGEST_STREAM_SQL = f"""
SELECT movement_id, org_id, warehouse_id, item_id, move_date, kind, direction, qty, amount, posted_at
FROM ({INGEST_MOVEMENTS_SQL})
"""

PURCHASE_LINE_CDC_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase_line),
r AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn FROM d)
SELECT line_id, revision, po_no, org_id, warehouse_id, item_id, due_date, order_qty, open_qty, doc_status, revised_at
FROM r WHERE rn = 1
"""

ROUTE_PICK_TOTALS_STREAM_SQL = ROUTE_PICK_TOTALS_SQL
