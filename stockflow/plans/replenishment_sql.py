"""DuckDB restatements of the replenishment queries at their default parameters.

Balances are computed with a running window over a generated day series
rather than the closed form the Spark job uses, so the two agree only if the
arithmetic does.
"""

from __future__ import annotations

from stockflow.functions.sqltext import exact_quotient

AS_OF = "DATE '2024-04-20'"


def plan_sql(as_of: str = AS_OF, today: str | None = None, horizon: int = 15, uplift: str | None = None,
             overrides: bool = False, excluded_codes: tuple[str, ...] = (), org_filter: str = "") -> str:
    """WITH-clause text ending in a ``plan`` relation with every plan column."""
    today = today or as_of
    codes = ", ".join(f"'{c}'" for c in excluded_codes)
    excluded = (
        f"AND NOT coalesce(kind = 'transfer' AND peer_warehouse_id IN "
        f"(SELECT warehouse_id FROM warehouse WHERE warehouse_code IN ({codes})), false)"
        if excluded_codes
        else ""
    )
    if overrides:
        policy = """
pol AS (
  SELECT k.org_id, k.warehouse_id, k.item_id,
         coalesce(o.uplift_pct, p.uplift_pct, 0) AS uplift_pct,
         coalesce(o.lead_days, p.lead_days, 0) AS lead_days,
         coalesce(o.min_order_qty, p.min_order_qty, 0) AS min_order_qty
  FROM keys k LEFT JOIN item_policy p USING (item_id)
  LEFT JOIN cur_edit o USING (org_id, warehouse_id, item_id)
),"""
    else:
        policy = """
pol AS (
  SELECT k.org_id, k.warehouse_id, k.item_id,
         coalesce(p.uplift_pct, 0) AS uplift_pct,
         coalesce(p.lead_days, 0) AS lead_days,
         coalesce(p.min_order_qty, 0) AS min_order_qty
  FROM keys k LEFT JOIN item_policy p USING (item_id)
),"""
    uplift_col = uplift or "pol.uplift_pct"
    cover = exact_quotient("on_hand", "rate_5d", 4, 9, 6)
    return f"""
WITH mv AS (
  SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date,
         lower(trim(kind)) AS kind, direction, qty, peer_warehouse_id
  FROM movement WHERE move_date <= {as_of} {org_filter}
),
outq AS (
  SELECT org_id, warehouse_id, item_id, 10 - ({as_of} - move_date) AS day_no, sum(qty) AS q
  FROM mv
  WHERE direction = -1 AND kind IN ('issue', 'transfer') AND move_date > {as_of} - 10 {excluded}
  GROUP BY ALL
),
hist AS (
  SELECT org_id, warehouse_id, item_id, sum(direction * qty) AS on_hand FROM mv GROUP BY ALL
),
pk AS (
  SELECT org_id, warehouse_id, item_id, max(q) AS peak,
         sum(q) FILTER (WHERE day_no BETWEEN 5 AND 9) AS s5, sum(q) AS s10
  FROM outq GROUP BY ALL
),
pl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn FROM purchase_line
  ) WHERE rn = 1
),
cnt AS (
  SELECT * FROM pl WHERE doc_status = 'C' AND open_qty > 0 AND due_date > {as_of}
),
inq AS (
  SELECT org_id, warehouse_id, item_id, (due_date - {as_of}) + 1 AS day_no, sum(open_qty) AS q
  FROM cnt GROUP BY ALL
),
keys AS (
  SELECT org_id, warehouse_id, item_id FROM hist
  UNION SELECT org_id, warehouse_id, item_id FROM cnt
),
edit_rows AS (
  SELECT * FROM plan_override
),
cur_edit AS (
  SELECT org_id, warehouse_id, item_id,
    arg_max(uplift_pct, (edited_at, override_id)) FILTER (WHERE uplift_pct IS NOT NULL) AS uplift_pct,
    arg_max(lead_days, (edited_at, override_id)) FILTER (WHERE lead_days IS NOT NULL) AS lead_days,
    arg_max(min_order_qty, (edited_at, override_id)) FILTER (WHERE min_order_qty IS NOT NULL) AS min_order_qty,
    count(*) AS edits, max(edited_at) AS last_edited_at
  FROM edit_rows GROUP BY ALL
),{policy}
base AS (
  SELECT k.org_id, k.warehouse_id, k.item_id,
         CAST(coalesce(h.on_hand, 0) AS DECIMAL(28,4)) AS on_hand,
         CAST(coalesce(pk.peak, 0) AS DECIMAL(28,4)) AS peak,
         CAST(coalesce(pk.s5, 0) AS DECIMAL(28,4)) AS s5,
         CAST(coalesce(pk.s10, 0) AS DECIMAL(28,4)) AS s10,
         CAST({uplift_col} AS DECIMAL(7,2)) AS uplift_pct,
         CAST(pol.lead_days AS DECIMAL(6,2)) AS lead_days,
         CAST(pol.min_order_qty AS DECIMAL(18,4)) AS min_order_qty
  FROM keys k
  LEFT JOIN hist h USING (org_id, warehouse_id, item_id)
  LEFT JOIN pk USING (org_id, warehouse_id, item_id)
  LEFT JOIN pol USING (org_id, warehouse_id, item_id)
),
rates AS (
  SELECT *,
    CAST(s5 * 0.2 AS DECIMAL(28,9)) AS base_5d,
    CAST(s10 * 0.1 AS DECIMAL(28,9)) AS base_10d,
    CAST(CAST(s5 * 0.2 AS DECIMAL(28,5)) * (1 + uplift_pct * 0.01) AS DECIMAL(28,9)) AS rate_5d,
    CAST(CAST(s10 * 0.1 AS DECIMAL(28,5)) * (1 + uplift_pct * 0.01) AS DECIMAL(28,9)) AS rate_10d
  FROM base
),
grid AS (
  SELECT r.org_id, r.warehouse_id, r.item_id, r.day_no, r.peak, r.on_hand, r.rate_5d,
         coalesce(i.q, 0) AS inbound
  FROM (SELECT org_id, warehouse_id, item_id, peak, on_hand, rate_5d, unnest(range(1, 17)) AS day_no FROM rates) r
  LEFT JOIN inq i USING (org_id, warehouse_id, item_id, day_no)
),
proj AS (
  SELECT org_id, warehouse_id, item_id, day_no, peak,
    CAST(on_hand + sum(inbound) OVER (PARTITION BY org_id, warehouse_id, item_id ORDER BY day_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         - (day_no - 1) * rate_5d AS DECIMAL(35,9)) AS balance
  FROM grid
),
so AS (
  SELECT org_id, warehouse_id, item_id,
    min(day_no) FILTER (WHERE day_no >= 2 AND balance < peak) AS stockout_day_no,
    max(balance) FILTER (WHERE day_no = 16) AS balance_16
  FROM proj GROUP BY ALL
),
calc AS (
  SELECT r.*, so.stockout_day_no, so.balance_16,
    CASE WHEN so.stockout_day_no IS NULL THEN NULL
         ELSE CAST({as_of} + CAST(so.stockout_day_no - 1 AS INTEGER) AS DATE) END AS stockout_date,
    CAST(round_even(r.lead_days, 0) AS INTEGER) AS lead,
    CASE WHEN r.lead_days = 0 THEN CAST(r.rate_5d AS DECIMAL(35,11))
         ELSE CAST(r.rate_5d * r.lead_days AS DECIMAL(35,11)) END AS safety_stock,
    CASE WHEN r.rate_5d = 0 THEN CAST(0 AS DECIMAL(38,6))
         ELSE {cover.replace('on_hand', 'r.on_hand').replace('rate_5d', 'r.rate_5d')} END AS days_of_cover
  FROM rates r JOIN so USING (org_id, warehouse_id, item_id)
),
flagged AS (
  SELECT *,
    CAST(stockout_date - lead AS DATE) AS reorder_date,
    coalesce(stockout_date IS NOT NULL AND (stockout_date - {today}) <= {horizon}, false) AS purchase_flag
  FROM calc
),
plan AS (
  SELECT *,
    CASE WHEN purchase_flag THEN greatest(reorder_date, {today}) END AS order_date,
    CAST(CASE WHEN purchase_flag THEN greatest(safety_stock, CAST(min_order_qty AS DECIMAL(35,11))) ELSE 0 END
         AS DECIMAL(35,11)) AS order_qty,
    CASE WHEN purchase_flag THEN CAST(greatest(reorder_date, {today}) + lead AS DATE) END AS arrival_date
  FROM flagged
)
"""


PLAN = plan_sql()

REPLENISHMENT_PLAN_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, peak, on_hand, rate_5d, rate_10d, balance_16, stockout_date,
       safety_stock, days_of_cover, reorder_date, purchase_flag, order_date, order_qty, arrival_date
FROM plan
"""

RECALCULATE_PLAN_SQL = plan_sql(overrides=True) + """
SELECT org_id, warehouse_id, item_id, uplift_pct, lead_days, min_order_qty, rate_5d, rate_10d,
       stockout_date, safety_stock, days_of_cover, reorder_date, purchase_flag, order_date, order_qty,
       arrival_date
FROM plan
"""

PLAN_INPUTS_SQL = PLAN + """
SELECT b.org_id, b.warehouse_id, b.item_id, b.s10 AS out_total, b.on_hand,
       CAST(coalesce((SELECT sum(q) FROM inq i WHERE i.org_id = b.org_id AND i.warehouse_id = b.warehouse_id
                      AND i.item_id = b.item_id AND i.day_no BETWEEN 2 AND 16), 0) AS DECIMAL(28,4)) AS in_total,
       b.uplift_pct, b.lead_days, b.min_order_qty
FROM base b
"""

DAILY_OUTBOUND_SQL = PLAN + """
SELECT h.org_id, h.warehouse_id, h.item_id, CAST(h.day_no AS INTEGER) AS day_no,
       CAST(DATE '2024-04-20' - CAST(10 - h.day_no AS INTEGER) AS DATE) AS day,
       CAST(coalesce(o.q, 0) AS DECIMAL(28,4)) AS out_qty
FROM (SELECT org_id, warehouse_id, item_id, unnest(range(1, 11)) AS day_no FROM hist) h
LEFT JOIN outq o USING (org_id, warehouse_id, item_id, day_no)
"""

ON_HAND_SNAPSHOT_SQL = """
WITH mv AS (
  SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, direction, qty, amount
  FROM movement WHERE move_date <= DATE '2024-04-20'
)
SELECT org_id, warehouse_id, item_id, CAST(sum(direction * qty) AS DECIMAL(28,4)) AS on_hand,
       CAST(sum(direction * amount) AS DECIMAL(28,2)) AS amount_on_hand
FROM mv GROUP BY ALL
"""

INBOUND_SCHEDULE_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, CAST(day_no AS INTEGER) AS day_no,
       CAST(DATE '2024-04-20' + CAST(day_no - 1 AS INTEGER) AS DATE) AS due_date,
       CAST(q AS DECIMAL(28,4)) AS inbound_qty
FROM inq WHERE day_no BETWEEN 2 AND 16 AND q > 0
"""

NEXT_DELIVERIES_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, CAST(n AS INTEGER) AS n, due_date, qty FROM (
  SELECT org_id, warehouse_id, item_id, due_date, CAST(sum(open_qty) AS DECIMAL(28,4)) AS qty,
         row_number() OVER (PARTITION BY org_id, warehouse_id, item_id ORDER BY due_date) AS n
  FROM cnt GROUP BY org_id, warehouse_id, item_id, due_date
) WHERE n <= 3
"""

INVENTORY_PROJECTION_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, CAST(day_no AS INTEGER) AS day_no,
       CAST(DATE '2024-04-20' + CAST(day_no - 1 AS INTEGER) AS DATE) AS day, balance, balance < peak AS short
FROM proj
"""

FIRST_STOCKOUT_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, CAST(stockout_day_no AS INTEGER) AS stockout_day_no, stockout_date FROM plan
"""

PEAK_OUTBOUND_SQL = PLAN + """
SELECT h.org_id, h.warehouse_id, h.item_id, CAST(coalesce(pk.peak, 0) AS DECIMAL(28,4)) AS peak,
       CAST(coalesce((SELECT min(day_no) FROM outq o WHERE o.org_id = h.org_id AND o.warehouse_id = h.warehouse_id
                       AND o.item_id = h.item_id AND o.q = pk.peak AND pk.peak > 0), 1) AS INTEGER) AS peak_day_no
FROM hist h LEFT JOIN pk USING (org_id, warehouse_id, item_id)
"""

DEMAND_RATES_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, base_5d, base_10d FROM rates
"""

APPLY_UPLIFT_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, uplift_pct, rate_5d, rate_10d FROM rates
"""

SAFETY_STOCK_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, lead_days, safety_stock FROM plan
"""

DAYS_OF_COVER_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, on_hand, rate_5d, days_of_cover FROM plan
"""

REORDER_DATE_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, lead, stockout_date, reorder_date FROM plan
"""

PURCHASE_FLAG_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, stockout_date, purchase_flag FROM plan
"""

ORDER_SUGGESTION_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, purchase_flag, order_date, order_qty, arrival_date FROM plan
"""

SHORTAGE_DAYS_SQL = PLAN + """
SELECT p.org_id, p.warehouse_id, p.item_id, CAST(p.day_no AS INTEGER) AS day_no,
       p.day_no = s.stockout_day_no AS is_stockout_day
FROM proj p JOIN so s USING (org_id, warehouse_id, item_id)
WHERE s.stockout_day_no IS NOT NULL AND p.balance < p.peak
"""

URGENT_ORDERS_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, stockout_date, reorder_date, order_qty, arrival_date
FROM plan WHERE purchase_flag AND order_date = DATE '2024-04-20'
"""

UPLIFT_SENSITIVITY_SQL = "\nUNION ALL\n".join(
    plan_sql(uplift=f"CAST({u} AS DECIMAL(7,2))").replace("WITH mv AS", "SELECT * FROM (WITH mv AS", 1)
    + f"""
SELECT CAST({u} AS DECIMAL(7,2)) AS uplift_pct, count(*) AS plan_rows, count(*) FILTER (WHERE purchase_flag) AS flagged,
       CAST(sum(order_qty) AS DECIMAL(38,11)) AS total_order_qty
FROM plan)"""
    for u in (-20, 0, 20, 50)
)

PLAN_SNAPSHOT_HISTORY_SQL = "WITH p AS (\n" + "\nUNION ALL\n".join(
    plan_sql(as_of=f"DATE '{d}'").replace("WITH mv AS", "SELECT * FROM (WITH mv AS", 1)
    + f"""
SELECT DATE '{d}' AS as_of, org_id, warehouse_id, item_id, stockout_date, purchase_flag, order_date, order_qty,
       arrival_date
FROM plan)"""
    for d in ("2024-04-18", "2024-04-19", "2024-04-20")
) + """
)
SELECT org_id, warehouse_id, item_id, as_of, stockout_date, purchase_flag, order_date, order_qty, arrival_date,
       lag(as_of) OVER w AS prev_as_of, lag(stockout_date) OVER w AS prev_stockout_date,
       lag(order_qty) OVER w AS prev_order_qty,
       CAST(stockout_date - lag(stockout_date) OVER w AS INTEGER) AS stockout_shift_days,
       order_qty - lag(order_qty) OVER w AS order_qty_change
FROM p WINDOW w AS (PARTITION BY org_id, warehouse_id, item_id ORDER BY as_of)
"""

PLAN_ACCURACY_SQL = PLAN + """,
obs AS (
  SELECT org_id, warehouse_id, item_id, move_date, sum(direction * qty) AS net FROM (
    SELECT DISTINCT movement_id, org_id, warehouse_id, item_id, move_date, direction, qty FROM movement
    WHERE move_date > DATE '2024-04-20' AND move_date <= DATE '2024-04-30'
  ) GROUP BY ALL
),
obs_days AS (
  SELECT p.org_id, p.warehouse_id, p.item_id, p.peak, p.on_hand, p.stockout_date, CAST(t.d AS DATE) AS day
  FROM plan p, range(DATE '2024-04-21', DATE '2024-05-01', INTERVAL 1 DAY) t(d)
),
bal AS (
  SELECT g.*, g.on_hand + sum(coalesce(o.net, 0)) OVER (
           PARTITION BY g.org_id, g.warehouse_id, g.item_id ORDER BY g.day
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM obs_days g LEFT JOIN obs o ON g.org_id IS NOT DISTINCT FROM o.org_id
    AND g.warehouse_id IS NOT DISTINCT FROM o.warehouse_id AND g.item_id IS NOT DISTINCT FROM o.item_id
    AND o.move_date = g.day
),
act AS (
  SELECT org_id, warehouse_id, item_id, max(peak) AS peak, max(on_hand) AS on_hand,
         max(stockout_date) AS predicted_stockout, min(day) FILTER (WHERE balance < peak) AS actual_stockout
  FROM bal GROUP BY org_id, warehouse_id, item_id
)
SELECT org_id, warehouse_id, item_id, peak, on_hand, predicted_stockout, actual_stockout,
       CAST(predicted_stockout - actual_stockout AS INTEGER) AS error_days,
       CASE WHEN actual_stockout IS NULL AND predicted_stockout IS NULL THEN 'no_stockout'
            WHEN actual_stockout IS NULL AND predicted_stockout > DATE '2024-04-30' THEN 'unverified'
            WHEN actual_stockout IS NULL THEN 'false_alarm'
            WHEN predicted_stockout IS NULL THEN 'missed'
            WHEN predicted_stockout = actual_stockout THEN 'on_time'
            WHEN predicted_stockout < actual_stockout THEN 'early'
            ELSE 'late' END AS outcome
FROM act
"""

ENRICH_PLAN_MASTER_DATA_SQL = PLAN + """
SELECT p.org_id, p.warehouse_id, w.warehouse_code, p.item_id, m.item_code, m.item_name, m.unit_id, m.unit_code,
       m.unit_name, p.order_qty
FROM plan p LEFT JOIN material m USING (item_id) LEFT JOIN warehouse w USING (warehouse_id)
"""

NUMBER_PLAN_LINES_SQL = PLAN + """
SELECT org_id, CAST(row_number() OVER (PARTITION BY org_id ORDER BY warehouse_id, item_id) AS INTEGER) AS line_no,
       warehouse_id, item_id
FROM plan
"""

PLAN_OVERRIDE_CURRENT_SQL = PLAN + """
SELECT org_id, warehouse_id, item_id, uplift_pct, lead_days, min_order_qty, edits, last_edited_at FROM cur_edit
"""

SCOPED_PLAN_SQL = plan_sql(
    excluded_codes=("CK01.001", "CK02.002"),
    org_filter="AND org_id = (SELECT min(org_id) FROM movement)",
) + """
SELECT org_id, warehouse_id, item_id, rate_5d, stockout_date, purchase_flag, order_qty
FROM plan WHERE org_id = (SELECT min(org_id) FROM movement)
"""

EXCLUDE_DESTINATIONS_SQL = """
WITH mv AS (SELECT DISTINCT movement_id, doc_no, line_no, org_id, warehouse_id, item_id, move_date, direction, qty,
                            peer_warehouse_id, kind FROM movement),
marked AS (
  SELECT DISTINCT doc_no FROM mv
  WHERE lower(trim(kind)) = 'transfer'
    AND peer_warehouse_id IN (SELECT warehouse_id FROM warehouse WHERE warehouse_code IN ('CK01.001', 'CK02.002'))
)
SELECT movement_id, doc_no, line_no, org_id, warehouse_id, item_id, move_date, direction, qty, peer_warehouse_id
FROM mv WHERE doc_no NOT IN (SELECT doc_no FROM marked)
"""

PURCHASE_LINE_CURRENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase_line),
r AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn,
             count(*) OVER (PARTITION BY line_id) AS revisions FROM d)
SELECT line_id, revision, revisions, po_no, org_id, warehouse_id, item_id, due_date, order_qty, open_qty,
       doc_status, revised_at
FROM r WHERE rn = 1
"""

SURPLUS_BEFORE_PURCHASE_SQL = PLAN + """,
low AS (SELECT org_id, warehouse_id, item_id, min(balance) AS low FROM proj GROUP BY ALL),
s AS (
  SELECT org_id, item_id, count(*) FILTER (WHERE purchase_flag) AS short_warehouses, count(*) FILTER (WHERE low > peak) AS surplus_warehouses,
         CAST(sum(order_qty) AS DECIMAL(38,11)) AS suggested_qty, CAST(sum(greatest(low - peak, 0)) AS DECIMAL(38,9)) AS surplus_qty
  FROM plan JOIN low USING (org_id, warehouse_id, item_id) GROUP BY ALL
)
SELECT *, CAST(least(suggested_qty, surplus_qty) AS DECIMAL(38,11)) AS transfer_qty,
       CAST(greatest(suggested_qty - surplus_qty, 0) AS DECIMAL(38,11)) AS purchase_qty
FROM s WHERE short_warehouses > 0
"""

SUPPLIER_LEAD_TIME_SQL = """
WITH r AS (SELECT DISTINCT movement_id, move_date FROM movement WHERE lower(trim(kind)) = 'receipt'),
l AS (SELECT DISTINCT line_id, last_value(item_id) OVER w AS item_id, last_value(due_date) OVER w AS due_date,
             CAST(first_value(revised_at) OVER w AS DATE) AS ordered FROM purchase_line
      WINDOW w AS (PARTITION BY line_id ORDER BY revision ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
j AS (SELECT item_id, move_date - due_date AS delay, move_date - ordered AS taken
      FROM (SELECT DISTINCT movement_id, line_id FROM receipt_link) JOIN r USING (movement_id) JOIN l USING (line_id))
SELECT item_id, count(*) AS receipts, count(*) FILTER (WHERE delay > 0) AS late_receipts, avg(delay) AS avg_delay_days,
       max(delay) AS max_delay_days, avg(taken) AS avg_lead_days, any_value(lead_days) AS policy_lead_days
FROM j LEFT JOIN item_policy USING (item_id) GROUP BY item_id
"""

PURCHASE_PLAN_SHEET_SQL = plan_sql(today="DATE '2024-04-22'", horizon=7) + """,
days AS (SELECT org_id, warehouse_id, item_id, unnest(range(1, 17)) AS day_no FROM plan),
lists AS (
  SELECT org_id, warehouse_id, item_id,
    list(CAST(coalesce(o.q, 0) AS DECIMAL(28,4)) ORDER BY day_no) FILTER (WHERE day_no <= 10) AS outbound,
    list(CAST(coalesce(i.q, 0) AS DECIMAL(28,4)) ORDER BY day_no) FILTER (WHERE day_no >= 2) AS inbound,
    list(balance ORDER BY day_no) AS balances
  FROM days LEFT JOIN outq o USING (org_id, warehouse_id, item_id, day_no) LEFT JOIN inq i USING (org_id, warehouse_id, item_id, day_no)
  JOIN proj USING (org_id, warehouse_id, item_id, day_no) GROUP BY ALL
),
due AS (SELECT org_id, warehouse_id, item_id, due_date, CAST(sum(open_qty) AS DECIMAL(28,4)) AS q FROM cnt GROUP BY ALL),
nxt AS (SELECT org_id, warehouse_id, item_id, list(due_date ORDER BY due_date)[1:3] AS dates, list(q ORDER BY due_date)[1:3] AS qtys
        FROM due GROUP BY ALL)
SELECT org_id, CAST(row_number() OVER (PARTITION BY org_id ORDER BY warehouse_id, item_id) AS INTEGER) AS line_no, warehouse_id,
       warehouse_code, item_id, item_code, item_name, unit_name, outbound, rate_10d, rate_5d, uplift_pct, on_hand, inbound, balances,
       peak, stockout_date, safety_stock, min_order_qty, lead_days, days_of_cover, coalesce(dates, []) AS delivery_dates,
       coalesce(qtys, []) AS delivery_qtys, reorder_date, purchase_flag, order_date, order_qty, arrival_date
FROM plan JOIN lists USING (org_id, warehouse_id, item_id) LEFT JOIN nxt USING (org_id, warehouse_id, item_id)
LEFT JOIN (SELECT item_id, item_code, item_name, unit_name FROM material) USING (item_id)
LEFT JOIN (SELECT warehouse_id, warehouse_code FROM warehouse) USING (warehouse_id)
"""

# A refreshed plan equals one that is built in full.
REFRESHED_PLAN_SQL = REPLENISHMENT_PLAN_SQL
