"""DuckDB restatements of the master-data and ingest queries at their default parameters."""

from __future__ import annotations

ACTIVE_WAREHOUSES_SQL = """
SELECT warehouse_id, master_id, warehouse_code, org_id, doc_status, forbid_status, creator_id, created_at, modifier_id,
       modified_at
FROM warehouse WHERE doc_status = 'C' AND forbid_status = 'A'
"""

WAREHOUSE_NAMES_SQL = """
SELECT n.warehouse_id, n.locale, n.warehouse_name, w.warehouse_code,
       CASE WHEN w.warehouse_id IS NULL THEN NULL ELSE coalesce(w.doc_status = 'C' AND w.forbid_status = 'A', false) END
         AS is_active
FROM warehouse_name n LEFT JOIN warehouse w USING (warehouse_id)
"""

_KEYS = """
WITH k AS (
  SELECT slot_id, doc_id, 'line_no' AS key_name, line_no AS key_value FROM item_slot
  UNION ALL SELECT slot_id, doc_id, 'warehouse_seq', warehouse_seq FROM item_slot
  UNION ALL SELECT slot_id, doc_id, 'item_seq', item_seq FROM item_slot
)
"""

KEY_FREQUENCIES_SQL = _KEYS + """
SELECT doc_id, key_name, CAST(key_value AS INTEGER) AS key_value, count(*) AS occurrences FROM k GROUP BY ALL
"""

ITEM_SLOT_AUDIT_SQL = """
WITH c AS (
  SELECT slot_id, doc_id,
         count(*) OVER (PARTITION BY doc_id, line_no) AS line_no_count,
         count(*) OVER (PARTITION BY doc_id, warehouse_seq) AS warehouse_seq_count,
         count(*) OVER (PARTITION BY doc_id, item_seq) AS item_seq_count
  FROM item_slot
)
SELECT slot_id, doc_id, line_no_count, warehouse_seq_count, item_seq_count,
       CASE WHEN greatest(line_no_count, warehouse_seq_count, item_seq_count) > 2 THEN 'error'
            WHEN greatest(line_no_count, warehouse_seq_count, item_seq_count) = 2 THEN 'warning' ELSE 'ok' END AS severity
FROM c
"""


def _ref(name: str, table: str, col: str, master: str, master_col: str) -> str:
    return f"""SELECT '{name}' AS reference, CAST({col} AS BIGINT) AS missing_id, count(*) AS rows FROM {table}
WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {master_col} FROM {master} WHERE {master_col} IS NOT NULL)
GROUP BY {col}"""


MASTER_DATA_INTEGRITY_SQL = "\nUNION ALL\n".join([
    _ref("movement.warehouse_id", "movement", "warehouse_id", "warehouse", "warehouse_id"),
    _ref("movement.peer_warehouse_id", "movement", "peer_warehouse_id", "warehouse", "warehouse_id"),
    _ref("purchase_line.warehouse_id", "purchase_line", "warehouse_id", "warehouse", "warehouse_id"),
    _ref("plan_override.warehouse_id", "plan_override", "warehouse_id", "warehouse", "warehouse_id"),
    _ref("warehouse_name.warehouse_id", "warehouse_name", "warehouse_id", "warehouse", "warehouse_id"),
    _ref("movement.item_id", "movement", "item_id", "material", "item_id"),
    _ref("purchase_line.item_id", "purchase_line", "item_id", "material", "item_id"),
    _ref("shop_order.item_id", "shop_order", "item_id", "material", "item_id"),
    _ref("plan_override.item_id", "plan_override", "item_id", "material", "item_id"),
    _ref("shop_order.unit_id", "shop_order", "unit_id", "material", "unit_id"),
    _ref("shop_order.shop_id", "shop_order", "shop_id", "route_stop", "shop_id"),
])

INGEST_MOVEMENTS_SQL = """
SELECT DISTINCT movement_id, doc_no, line_no, org_id, warehouse_id, item_id, move_date, lower(trim(kind)) AS kind,
       direction, qty, amount, peer_warehouse_id, peer_org_id, lot_no, posted_at
FROM movement
WHERE lower(trim(kind)) IN ('receipt', 'issue', 'transfer', 'adjustment') AND direction IN (1, -1) AND qty >= 0
  AND warehouse_id IN (SELECT warehouse_id FROM warehouse) AND item_id IN (SELECT item_id FROM material)
  AND NOT (lower(trim(kind)) = 'transfer' AND peer_warehouse_id IS NULL)
"""

SHOP_ORDER_INGEST_SQL = """
WITH l AS (SELECT DISTINCT order_line_id, order_no, org_id, shop_id, item_id, unit_id, delivery_date, qty
           FROM shop_order WHERE doc_status = 'C')
SELECT l.*, coalesce(l.unit_id = m.unit_id, false) AS stock_unit
FROM l JOIN material m USING (item_id)
WHERE l.shop_id IN (SELECT s.shop_id FROM route_stop s JOIN route_header h USING (route_doc_id) WHERE h.doc_status = 'C')
"""

MOVEMENT_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT count(*) - count(DISTINCT movement_id) AS repeat_copy,
         count(*) FILTER (WHERE kind <> lower(trim(kind))) AS kind_not_canonical,
         count(*) FILTER (WHERE lower(trim(kind)) NOT IN ('receipt', 'issue', 'transfer', 'adjustment')) AS kind_unknown,
         count(*) FILTER (WHERE qty = 0) AS zero_qty,
         count(*) FILTER (WHERE amount IS NULL) AS null_amount,
         count(*) FILTER (WHERE CAST(posted_at AS DATE) - move_date > 3) AS late_posting,
         count(*) FILTER (WHERE warehouse_id NOT IN (SELECT warehouse_id FROM warehouse)) AS unknown_warehouse,
         count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM material)) AS unknown_item
  FROM movement
)
SELECT * FROM (UNPIVOT f ON COLUMNS(*) INTO NAME "check" VALUE "rows")
"""

LATE_POSTINGS_SQL = """
SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date, posted_at,
       CAST(CAST(posted_at AS DATE) - move_date AS INTEGER) AS delay_days,
       date_trunc('month', CAST(posted_at AS DATE)) > date_trunc('month', move_date) AS crosses_month
FROM movement WHERE CAST(posted_at AS DATE) - move_date > 3
"""

TRANSFER_PAIR_CHECK_SQL = """
WITH t AS (SELECT DISTINCT movement_id, doc_no, direction, item_id, qty, warehouse_id, org_id, peer_warehouse_id,
                           peer_org_id FROM movement WHERE lower(trim(kind)) = 'transfer'),
g AS (
  SELECT doc_no, count(*) AS legs, count(*) FILTER (WHERE direction = -1) AS outs,
         count(*) FILTER (WHERE direction = 1) AS ins, count(DISTINCT item_id) AS items, count(DISTINCT qty) AS qtys
  FROM t GROUP BY doc_no
),
p AS (
  SELECT o.doc_no,
         coalesce(o.peer_warehouse_id = i.warehouse_id AND o.peer_org_id = i.org_id
                  AND i.peer_warehouse_id = o.warehouse_id AND i.peer_org_id = o.org_id, false) AS mirrored
  FROM t o JOIN t i ON o.doc_no = i.doc_no AND o.direction = -1 AND i.direction = 1
)
SELECT g.doc_no, g.legs,
       CASE WHEN g.legs <> 2 OR g.outs <> 1 OR g.ins <> 1 THEN 'leg_count'
            WHEN g.items <> 1 OR g.qtys <> 1 THEN 'item_or_qty'
            WHEN NOT p.mirrored THEN 'peer_mismatch' END AS problem
FROM g LEFT JOIN p USING (doc_no)
WHERE g.legs <> 2 OR g.outs <> 1 OR g.ins <> 1 OR g.items <> 1 OR g.qtys <> 1 OR NOT p.mirrored
"""

ROUTE_STOP_AUDIT_SQL = """
WITH s AS (
  SELECT route_doc_id, stop_id, stop_seq, shop_id, false AS added FROM route_stop
  UNION ALL SELECT route_doc_id, stop_id, stop_seq, shop_id, true FROM route_stop_added
),
c AS (
  SELECT route_doc_id, bill_no, added, stop_id, stop_seq, shop_id,
         count(*) OVER (PARTITION BY route_doc_id, stop_seq) AS seq_count, count(*) OVER (PARTITION BY route_doc_id, shop_id) AS shop_count
  FROM s JOIN route_header USING (route_doc_id) WHERE doc_status = 'C'
)
SELECT *, CASE WHEN greatest(seq_count, shop_count) > 2 THEN 'error' ELSE 'warning' END AS severity
FROM c WHERE greatest(seq_count, shop_count) >= 2
"""
