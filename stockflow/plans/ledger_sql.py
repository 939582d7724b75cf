"""DuckDB restatements of the stock ledger queries at their default parameters.

Prices are divided in exact integer arithmetic (DuckDB divides decimals in
floating point), and the monthly roll-forward uses a running window over a
generated month series instead of the Spark job's per-key arrays.
"""

from __future__ import annotations

from stockflow.functions.sqltext import exact_quotient

MV = """
WITH mv AS (
  SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date, lower(trim(kind)) AS kind, direction, qty,
         coalesce(amount, 0) AS amount, peer_org_id
  FROM movement WHERE move_date <= DATE '2024-04-30'
),
"""

SUMMARY = MV + """
s AS (
  SELECT org_id, warehouse_id, item_id,
    CAST(coalesce(sum(direction * qty) FILTER (WHERE move_date < DATE '2024-04-01'), 0) AS DECIMAL(38,4)) AS opening_qty,
    CAST(coalesce(sum(direction * amount) FILTER (WHERE move_date < DATE '2024-04-01'), 0) AS DECIMAL(38,2)) AS opening_amount,
    CAST(coalesce(sum(qty) FILTER (WHERE move_date >= DATE '2024-04-01' AND direction = 1), 0) AS DECIMAL(38,4)) AS received_qty,
    CAST(coalesce(sum(amount) FILTER (WHERE move_date >= DATE '2024-04-01' AND direction = 1), 0) AS DECIMAL(38,2)) AS received_amount,
    CAST(coalesce(sum(qty) FILTER (WHERE move_date >= DATE '2024-04-01' AND direction = -1), 0) AS DECIMAL(38,4)) AS issued_qty,
    CAST(coalesce(sum(amount) FILTER (WHERE move_date >= DATE '2024-04-01' AND direction = -1), 0) AS DECIMAL(38,2)) AS issued_amount
  FROM mv GROUP BY ALL
),
summary AS (
  SELECT *, CAST(opening_qty + received_qty - issued_qty AS DECIMAL(38,4)) AS closing_qty,
         CAST(opening_amount + received_amount - issued_amount AS DECIMAL(38,2)) AS closing_amount
  FROM s
)
"""

STOCK_SUMMARY_BY_LOT_SQL = """
WITH mv AS (
  SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, lot_no, move_date, direction, qty,
         coalesce(amount, 0) AS amount
  FROM movement WHERE move_date <= DATE '2024-04-30'
),
s AS (
  SELECT org_id, warehouse_id, item_id, lot_no,
    CAST(coalesce(sum(direction * qty) FILTER (WHERE move_date < DATE '2024-04-01'), 0) AS DECIMAL(38,4)) AS opening_qty,
    CAST(coalesce(sum(direction * amount) FILTER (WHERE move_date < DATE '2024-04-01'), 0) AS DECIMAL(38,2)) AS opening_amount,
    CAST(coalesce(sum(qty) FILTER (WHERE move_date >= DATE '2024-04-01' AND direction = 1), 0) AS DECIMAL(38,4)) AS received_qty,
    CAST(coalesce(sum(amount) FILTER (WHERE move_date >= DATE '2024-04-01' AND direction = 1), 0) AS DECIMAL(38,2)) AS received_amount,
    CAST(coalesce(sum(qty) FILTER (WHERE move_date >= DATE '2024-04-01' AND direction = -1), 0) AS DECIMAL(38,4)) AS issued_qty,
    CAST(coalesce(sum(amount) FILTER (WHERE move_date >= DATE '2024-04-01' AND direction = -1), 0) AS DECIMAL(38,2)) AS issued_amount
  FROM mv GROUP BY ALL
)
SELECT org_id, warehouse_id, item_id, lot_no, opening_qty, opening_amount, received_qty, received_amount, issued_qty,
       issued_amount, CAST(opening_qty + received_qty - issued_qty AS DECIMAL(38,4)) AS closing_qty,
       CAST(opening_amount + received_amount - issued_amount AS DECIMAL(38,2)) AS closing_amount
FROM s
"""

STOCK_SUMMARY_SQL = SUMMARY + """
SELECT org_id, warehouse_id, item_id, opening_qty, opening_amount, received_qty, received_amount, issued_qty,
       issued_amount, closing_qty, closing_amount FROM summary
"""


def _price(part: str) -> str:
    return exact_quotient(f"{part}_amount", f"{part}_qty", 2, 4) + f" AS {part}_price"


PRICES = ", ".join(_price(p) for p in ("opening", "received", "issued", "closing"))

UNIT_PRICES_SQL = SUMMARY + f"SELECT org_id, warehouse_id, item_id, {PRICES} FROM summary"

HIDE_IDLE_ROWS_SQL = SUMMARY + """
SELECT org_id, warehouse_id, item_id, opening_qty, received_qty, received_amount, issued_qty, issued_amount, closing_qty
FROM summary WHERE NOT (received_qty = 0 AND issued_qty = 0 AND received_amount = 0 AND issued_amount = 0)
"""

ATTACH_WAREHOUSE_CODE_SQL = SUMMARY + """
SELECT s.org_id, s.warehouse_id, w.warehouse_code, s.item_id, s.closing_qty, s.closing_amount
FROM summary s JOIN warehouse w USING (warehouse_id)
"""

SUMMARY_DISPLAY_SQL = SUMMARY + """,
names AS (SELECT DISTINCT warehouse_id, warehouse_name FROM warehouse_name WHERE locale = 'zh_CN')
SELECT s.org_id, s.warehouse_id, s.item_id, n.warehouse_name, m.item_code, s.closing_qty, s.closing_amount
FROM summary s LEFT JOIN material m USING (item_id) LEFT JOIN names n USING (warehouse_id)
"""

STOCK_SUBTOTALS_SQL = SUMMARY + """,
g AS (
  SELECT CASE WHEN grouping(warehouse_id) = 1 THEN 'org' WHEN grouping(item_id) = 1 THEN 'warehouse' ELSE 'detail' END
           AS level,
         org_id, warehouse_id, item_id,
         CAST(sum(opening_qty) AS DECIMAL(38,4)) AS opening_qty, CAST(sum(received_qty) AS DECIMAL(38,4)) AS received_qty,
         CAST(sum(issued_qty) AS DECIMAL(38,4)) AS issued_qty, CAST(sum(closing_qty) AS DECIMAL(38,4)) AS closing_qty,
         CAST(sum(closing_amount) AS DECIMAL(38,2)) AS closing_amount
  FROM summary GROUP BY GROUPING SETS ((org_id, warehouse_id, item_id), (org_id, warehouse_id), (org_id))
)
SELECT level, level <> 'detail' AS is_total, org_id, warehouse_id, item_id, opening_qty, received_qty, issued_qty,
       closing_qty, closing_amount, """ + exact_quotient("closing_amount", "closing_qty", 2, 4) + """ AS closing_price
FROM g
"""

STOCK_SUMMARY_BY_PERIOD_SQL = """
WITH mv AS (
  SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date, direction, qty, coalesce(amount, 0) AS amount
  FROM movement WHERE move_date <= DATE '2024-04-30'
),
keys AS (SELECT DISTINCT org_id, warehouse_id, item_id FROM mv),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2024-05-01', INTERVAL 1 MONTH) t(m)),
grid AS (SELECT * FROM keys, months),
base AS (SELECT org_id, warehouse_id, item_id, sum(direction * qty) AS bq, sum(direction * amount) AS ba
         FROM mv WHERE move_date < DATE '2024-01-01' GROUP BY ALL),
act AS (
  SELECT org_id, warehouse_id, item_id, CAST(date_trunc('month', move_date) AS DATE) AS month,
         sum(qty) FILTER (WHERE direction = 1) AS rq, sum(amount) FILTER (WHERE direction = 1) AS ra,
         sum(qty) FILTER (WHERE direction = -1) AS iq, sum(amount) FILTER (WHERE direction = -1) AS ia
  FROM mv WHERE move_date >= DATE '2024-01-01' GROUP BY ALL
),
j AS (
  SELECT g.org_id, g.warehouse_id, g.item_id, g.month, coalesce(b.bq, 0) AS bq, coalesce(b.ba, 0) AS ba,
         coalesce(a.rq, 0) AS rq, coalesce(a.ra, 0) AS ra, coalesce(a.iq, 0) AS iq, coalesce(a.ia, 0) AS ia
  FROM grid g LEFT JOIN base b USING (org_id, warehouse_id, item_id)
  LEFT JOIN act a USING (org_id, warehouse_id, item_id, month)
),
r AS (
  SELECT *, bq + coalesce(sum(rq - iq) OVER w, 0) AS oq, ba + coalesce(sum(ra - ia) OVER w, 0) AS oa
  FROM j WINDOW w AS (PARTITION BY org_id, warehouse_id, item_id ORDER BY month
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT org_id, warehouse_id, item_id, month, CAST(oq AS DECIMAL(38,4)) AS opening_qty,
       CAST(oa AS DECIMAL(38,2)) AS opening_amount, CAST(rq AS DECIMAL(38,4)) AS received_qty,
       CAST(ra AS DECIMAL(38,2)) AS received_amount, CAST(iq AS DECIMAL(38,4)) AS issued_qty,
       CAST(ia AS DECIMAL(38,2)) AS issued_amount, CAST(oq + rq - iq AS DECIMAL(38,4)) AS closing_qty,
       CAST(oa + ra - ia AS DECIMAL(38,2)) AS closing_amount
FROM r
"""

STOCK_COST_BREAKDOWN_SQL = """
WITH mv AS (SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date, direction FROM movement
            WHERE move_date <= DATE '2024-04-30'),
c AS (SELECT DISTINCT movement_id, cost_item, amount FROM movement_cost),
j AS (SELECT * FROM c JOIN mv USING (movement_id)),
s AS (
  SELECT org_id, warehouse_id, item_id, cost_item,
    CAST(coalesce(sum(direction * amount) FILTER (WHERE move_date < DATE '2024-04-01'), 0) AS DECIMAL(38,2)) AS opening_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE move_date >= DATE '2024-04-01' AND direction = 1), 0) AS DECIMAL(38,2)) AS received_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE move_date >= DATE '2024-04-01' AND direction = -1), 0) AS DECIMAL(38,2)) AS issued_amount
  FROM j GROUP BY ALL
)
SELECT *, CAST(opening_amount + received_amount - issued_amount AS DECIMAL(38,2)) AS closing_amount FROM s
"""

STOCK_SUMMARY_BY_PERIOD_COST_SQL = """
WITH mv AS (SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date, direction FROM movement
            WHERE move_date <= DATE '2024-04-30'),
c AS (SELECT DISTINCT movement_id, cost_item, coalesce(amount, 0) AS amount FROM movement_cost),
j AS (SELECT * FROM c JOIN mv USING (movement_id)),
keys AS (SELECT DISTINCT org_id, warehouse_id, item_id, cost_item FROM j),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2024-05-01', INTERVAL 1 MONTH) t(m)),
grid AS (SELECT * FROM keys, months),
base AS (SELECT org_id, warehouse_id, item_id, cost_item, sum(direction * amount) AS ba
         FROM j WHERE move_date < DATE '2024-01-01' GROUP BY ALL),
act AS (
  SELECT org_id, warehouse_id, item_id, cost_item, CAST(date_trunc('month', move_date) AS DATE) AS month,
         sum(amount) FILTER (WHERE direction = 1) AS ra, sum(amount) FILTER (WHERE direction = -1) AS ia
  FROM j WHERE move_date >= DATE '2024-01-01' GROUP BY ALL
),
g AS (
  SELECT g.org_id, g.warehouse_id, g.item_id, g.cost_item, g.month, coalesce(b.ba, 0) AS ba,
         coalesce(a.ra, 0) AS ra, coalesce(a.ia, 0) AS ia
  FROM grid g LEFT JOIN base b USING (org_id, warehouse_id, item_id, cost_item)
  LEFT JOIN act a USING (org_id, warehouse_id, item_id, cost_item, month)
),
r AS (
  SELECT *, ba + coalesce(sum(ra - ia) OVER w, 0) AS oa
  FROM g WINDOW w AS (PARTITION BY org_id, warehouse_id, item_id, cost_item ORDER BY month
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT org_id, warehouse_id, item_id, cost_item, month, CAST(oa AS DECIMAL(38,2)) AS opening_amount,
       CAST(ra AS DECIMAL(38,2)) AS received_amount, CAST(ia AS DECIMAL(38,2)) AS issued_amount,
       CAST(oa + ra - ia AS DECIMAL(38,2)) AS closing_amount
FROM r
"""

STOCK_AGING_SQL = MV + """
d AS (
  SELECT org_id, warehouse_id, item_id, move_date, sum(direction * qty) AS net,
         sum(qty) FILTER (WHERE direction = 1) AS received
  FROM mv GROUP BY ALL
),
l AS (
  SELECT org_id, warehouse_id, item_id, move_date, coalesce(received, 0) AS received,
         sum(net) OVER (PARTITION BY org_id, warehouse_id, item_id) AS on_hand,
         coalesce(sum(received) OVER (PARTITION BY org_id, warehouse_id, item_id ORDER BY move_date DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
  FROM d
),
q AS (
  SELECT *, least(received, greatest(on_hand - newer, 0)) AS layer, DATE '2024-04-30' - move_date AS age
  FROM l WHERE on_hand > 0
),
g AS (
  SELECT org_id, warehouse_id, item_id, max(on_hand) AS on_hand, sum(layer) AS aged,
    coalesce(sum(layer) FILTER (WHERE age BETWEEN 0 AND 30), 0) AS a1,
    coalesce(sum(layer) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS a2,
    coalesce(sum(layer) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS a3,
    coalesce(sum(layer) FILTER (WHERE age BETWEEN 91 AND 180), 0) AS a4,
    coalesce(sum(layer) FILTER (WHERE age >= 181), 0) AS a5
  FROM q GROUP BY ALL
)
SELECT org_id, warehouse_id, item_id, CAST(on_hand AS DECIMAL(38,4)) AS on_hand,
       CAST(a1 AS DECIMAL(38,4)) AS qty_0_30, CAST(a2 AS DECIMAL(38,4)) AS qty_31_60,
       CAST(a3 AS DECIMAL(38,4)) AS qty_61_90, CAST(a4 AS DECIMAL(38,4)) AS qty_91_180,
       CAST(a5 AS DECIMAL(38,4)) AS qty_over_180, CAST(on_hand - aged AS DECIMAL(38,4)) AS qty_unaged
FROM g
"""

ORG_REPORTS = SUMMARY + """,
rep AS (
  SELECT org_id, row_number() OVER (PARTITION BY org_id ORDER BY warehouse_id, item_id) AS old_row,
         warehouse_id, item_id, closing_qty FROM summary
),
coded AS (SELECT r.*, w.warehouse_code FROM rep r JOIN warehouse w USING (warehouse_id))
"""

UNION_ORG_REPORTS_SQL = ORG_REPORTS + """
SELECT row_number() OVER (ORDER BY org_id, old_row) AS row_no, org_id, old_row, warehouse_id, warehouse_code, item_id,
       closing_qty
FROM coded
"""

RENUMBER_ROWS_SQL = ORG_REPORTS + """
SELECT row_number() OVER (ORDER BY org_id, old_row) AS row_no, org_id, warehouse_id, item_id, closing_qty FROM coded
"""

CONSOLIDATED_STOCK_SUMMARY_SQL = SUMMARY + f""",
p AS (SELECT *, {PRICES} FROM summary
      WHERE NOT (received_qty = 0 AND issued_qty = 0 AND received_amount = 0 AND issued_amount = 0))
SELECT row_number() OVER (ORDER BY p.org_id, warehouse_id, item_id) AS row_no, p.org_id, warehouse_id, w.warehouse_code,
       item_id, opening_qty, opening_amount, opening_price, received_qty, received_amount, received_price,
       issued_qty, issued_amount, issued_price, closing_qty, closing_amount, closing_price
FROM p JOIN warehouse w USING (warehouse_id)
"""

SELECT_ORGS_SQL = """
SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date, direction, qty FROM movement
WHERE org_id = (SELECT min(org_id) FROM movement)
"""

LEDGER_SCOPE_SQL = """
SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date, lower(trim(kind)) AS kind, direction, qty, amount
FROM movement
WHERE move_date <= DATE '2024-04-30'
  AND item_id IN (SELECT item_id FROM material WHERE item_code BETWEEN '1.01' AND '3.06.99999')
  AND lower(trim(kind)) <> 'adjustment'
  AND NOT (lower(trim(kind)) = 'transfer' AND peer_org_id IS NOT DISTINCT FROM org_id)
"""

# The stored history must give what the full ledger gives.
STORED_STOCK_SUMMARY_SQL = STOCK_SUMMARY_SQL

DATED_CLOSING_STOCK_SQL = """
WITH mv AS (SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date, direction * qty AS q FROM movement),
d AS (SELECT org_id, warehouse_id, item_id, move_date AS stock_date FROM mv GROUP BY ALL)
SELECT d.org_id, d.warehouse_id, d.item_id, d.stock_date,
       CAST(sum(q) FILTER (WHERE move_date = stock_date) AS DECIMAL(38,4)) AS day_change,
       CAST(sum(q) AS DECIMAL(38,4)) AS on_hand
FROM d JOIN mv ON mv.org_id = d.org_id AND mv.warehouse_id = d.warehouse_id AND mv.item_id = d.item_id AND move_date <= stock_date
GROUP BY ALL
"""

MONTH_END_RESTATEMENT_SQL = """
WITH mv AS (SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date, posted_at, direction * qty AS q,
                   direction * coalesce(amount, 0) AS a FROM movement),
e AS (SELECT unnest([DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31', DATE '2024-04-30']) AS month_end),
j AS (SELECT mv.*, month_end, CAST(posted_at AS DATE) > month_end AS late FROM mv JOIN e ON move_date <= month_end)
SELECT org_id, warehouse_id, item_id, month_end,
       CAST(coalesce(sum(q) FILTER (WHERE NOT late), 0) AS DECIMAL(38,4)) AS closed_qty, CAST(sum(q) AS DECIMAL(38,4)) AS restated_qty,
       CAST(coalesce(sum(a) FILTER (WHERE NOT late), 0) AS DECIMAL(38,2)) AS closed_amount,
       CAST(sum(a) AS DECIMAL(38,2)) AS restated_amount, count(*) FILTER (WHERE late) AS late_movements
FROM j GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0
"""

# Receipt days are matched with the stock as intervals of a cumulative quantity, not by a running remainder.
STOCK_AGING_VALUE_SQL = f"""
WITH mv AS (SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date, lower(trim(kind)) AS kind, direction, qty, amount
            FROM movement WHERE move_date <= DATE '2024-04-30'),
stock AS (SELECT org_id, warehouse_id, item_id, sum(direction * qty) AS stock FROM mv GROUP BY ALL HAVING sum(direction * qty) > 0),
r AS (SELECT org_id, warehouse_id, item_id, move_date, sum(qty) AS got, sum(amount) AS a, sum(qty) FILTER (WHERE amount IS NOT NULL) AS aq
      FROM mv WHERE direction = 1 AND kind = 'receipt' GROUP BY ALL),
c AS (SELECT *, {exact_quotient("a", "aq", 2, 4)} AS cost,
             sum(got) OVER (PARTITION BY org_id, warehouse_id, item_id ORDER BY move_date DESC) AS upto FROM r),
p AS (
  SELECT s.org_id, s.warehouse_id, s.item_id, DATE '2024-04-30' - move_date AS age, least(upto, stock) - (upto - got) AS q, cost
  FROM stock s JOIN c USING (org_id, warehouse_id, item_id) WHERE upto - got < stock
  UNION ALL
  SELECT s.org_id, s.warehouse_id, s.item_id, NULL, stock - coalesce((SELECT sum(got) FROM r WHERE r.org_id = s.org_id
         AND r.warehouse_id = s.warehouse_id AND r.item_id = s.item_id), 0), NULL FROM stock s
)
SELECT org_id, warehouse_id, item_id,
       CASE WHEN age IS NULL THEN 'unaged' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 180 THEN '91-180' ELSE 'over 180' END AS age_bucket,
       CAST(sum(q) AS DECIMAL(38,4)) AS qty,
       CAST(round(coalesce(sum(CAST(q AS DECIMAL(20,4)) * CAST(cost AS DECIMAL(17,6))), 0), 2) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(sum(q) FILTER (WHERE cost IS NULL), 0) AS DECIMAL(38,4)) AS unvalued_qty
FROM p WHERE q > 0 GROUP BY ALL
"""

FILTERED_STOCK_REPORT_SQL = f"""
WITH mv AS ({LEDGER_SCOPE_SQL}),
keys AS (SELECT DISTINCT org_id, warehouse_id, item_id FROM mv),
months AS (SELECT unnest([DATE '2024-01-01', DATE '2024-02-01', DATE '2024-03-01', DATE '2024-04-01']) AS month),
s AS (
  SELECT k.org_id, month, group_code, k.warehouse_id, warehouse_code, k.item_id,
    coalesce(sum(direction * qty) FILTER (WHERE move_date < month), 0) AS oq,
    coalesce(sum(direction * amount) FILTER (WHERE move_date < month), 0) AS oa,
    coalesce(sum(qty) FILTER (WHERE direction = 1 AND date_trunc('month', move_date) = month), 0) AS rq,
    coalesce(sum(amount) FILTER (WHERE direction = 1 AND date_trunc('month', move_date) = month), 0) AS ra,
    coalesce(sum(qty) FILTER (WHERE direction = -1 AND date_trunc('month', move_date) = month), 0) AS iq,
    coalesce(sum(amount) FILTER (WHERE direction = -1 AND date_trunc('month', move_date) = month), 0) AS ia
  FROM keys k CROSS JOIN months JOIN mv USING (org_id, warehouse_id, item_id)
  JOIN material m ON m.item_id = k.item_id JOIN warehouse w ON w.warehouse_id = k.warehouse_id
  GROUP BY ALL
),
u AS (
  SELECT 'detail' AS level, * FROM s
  UNION ALL
  SELECT 'subtotal', org_id, month, group_code, NULL, NULL, NULL, sum(oq), sum(oa), sum(rq), sum(ra), sum(iq), sum(ia)
  FROM s GROUP BY org_id, month, group_code
),
n AS (SELECT *, CAST(oq + rq - iq AS DECIMAL(38,4)) AS cq, CAST(oa + ra - ia AS DECIMAL(38,2)) AS ca FROM u)
SELECT row_number() OVER (ORDER BY org_id, month, group_code, level, warehouse_id, item_id) AS row_no,
       level, org_id, month, group_code, warehouse_id, warehouse_code, item_id,
       oq AS opening_qty, oa AS opening_amount, rq AS received_qty, ra AS received_amount, iq AS issued_qty, ia AS issued_amount,
       cq AS closing_qty, ca AS closing_amount, {exact_quotient("ca", "cq", 2, 4)} AS closing_price
FROM n
"""

STOCK_REPORT_BY_COST_SQL = f"""
WITH mv AS ({LEDGER_SCOPE_SQL}),
c AS (SELECT DISTINCT movement_id, cost_item, amount FROM movement_cost),
rest AS (
  SELECT movement_id, coalesce(any_value(mv.amount), 0) - coalesce(sum(c.amount), 0) AS amount
  FROM mv LEFT JOIN c USING (movement_id) GROUP BY movement_id
),
parts AS (SELECT * FROM c UNION ALL SELECT movement_id, NULL, amount FROM rest WHERE amount <> 0),
p AS (SELECT org_id, warehouse_id, item_id, move_date, direction, cost_item, parts.amount FROM parts JOIN mv USING (movement_id)),
months AS (SELECT unnest([DATE '2024-01-01', DATE '2024-02-01', DATE '2024-03-01', DATE '2024-04-01']) AS month),
s AS (
  SELECT p.org_id, month, group_code, p.warehouse_id, warehouse_code, p.item_id, cost_item,
    coalesce(sum(direction * amount) FILTER (WHERE move_date < month), 0) AS oa,
    coalesce(sum(amount) FILTER (WHERE direction = 1 AND date_trunc('month', move_date) = month), 0) AS ra,
    coalesce(sum(amount) FILTER (WHERE direction = -1 AND date_trunc('month', move_date) = month), 0) AS ia
  FROM p CROSS JOIN months JOIN material m ON m.item_id = p.item_id JOIN warehouse w ON w.warehouse_id = p.warehouse_id
  GROUP BY ALL
),
u AS (
  SELECT 'detail' AS level, * FROM s
  UNION ALL
  SELECT 'subtotal', org_id, month, group_code, NULL, NULL, NULL, cost_item, sum(oa), sum(ra), sum(ia) FROM s GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY org_id, month, group_code, level, warehouse_id, item_id, cost_item NULLS LAST) AS row_no,
       level, org_id, month, group_code, warehouse_id, warehouse_code, item_id, cost_item, oa AS opening_amount,
       ra AS received_amount, ia AS issued_amount, CAST(oa + ra - ia AS DECIMAL(38,2)) AS closing_amount
FROM u
"""

RECALL_TRACE_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT movement_id, item_id, warehouse_id, peer_warehouse_id AS peer, move_date, lower(trim(kind)) AS kind, direction, qty
  FROM movement
),
reach AS (
  SELECT item_id, warehouse_id, move_date AS reached_on FROM m
  WHERE kind = 'receipt' AND direction = 1 AND qty > 0 AND move_date = DATE '2024-03-01'
  UNION
  SELECT r.item_id, m.peer, m.move_date FROM reach r JOIN m USING (item_id, warehouse_id)
  WHERE m.kind = 'transfer' AND m.direction = -1 AND m.qty > 0 AND m.peer IS NOT NULL AND m.move_date >= r.reached_on
),
first_day AS (SELECT item_id, warehouse_id, min(reached_on) AS reached_on FROM reach GROUP BY ALL)
SELECT f.item_id, f.warehouse_id, f.reached_on,
  CAST(coalesce(sum(m.qty) FILTER (m.kind = 'issue' AND m.direction = -1 AND m.move_date >= f.reached_on), 0) AS DECIMAL(38,4)) AS issued_qty,
  CAST(coalesce(sum(m.direction * m.qty), 0) AS DECIMAL(38,4)) AS on_hand
FROM first_day f LEFT JOIN m USING (item_id, warehouse_id) GROUP BY ALL
"""
