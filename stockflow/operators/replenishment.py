"""Replenishment planning: demand history, stock, arrivals and order suggestions.

A plan row is keyed by K = (org_id, warehouse_id, item_id). Its inputs are
ten days of outbound history ending at the plan date ``as_of``, the stock on
hand at ``as_of``, approved open purchase quantities arriving on plan days 2
to 16 and the item's replenishment policy. From them the plan derives demand
rates, sixteen projected daily balances, the first stockout day and, when the
stockout falls within the purchase horizon, a suggested order.

Inputs are built with one aggregation per fact table (map-side partial
aggregation first, so a hot item never lands whole in one task) and one join
on K. Every derived column is a plain column expression over the wide plan
row: the sixteen-day projection is a closed form, not a loop, so the whole
recalculation is a single narrow stage.

Decimal types are chosen so that no step loses scale: quantities sum to
decimal(28,4), rates are decimal(28,9), balances decimal(35,9).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.columns import (
    BALANCE,
    COVER,
    QTY_SUM,
    RATE,
    SAFETY,
    as_date,
    canonical_kind,
    date_lit,
    dec,
    is_outbound,
    signed,
    whole_days,
)
from stockflow.operators.clean import PLAN_KEY, counted_purchase_lines, distinct_movements

HISTORY_DAYS = 10
PROJECTION_DAYS = 16
DEFAULT_HORIZON = 15

OUT = [f"out_{i}" for i in range(1, HISTORY_DAYS + 1)]
INBOUND = [f"inbound_{i}" for i in range(1, PROJECTION_DAYS + 1)]
POLICY = ["uplift_pct", "lead_days", "min_order_qty"]
POLICY_TYPES = {
    "uplift_pct": T.DecimalType(7, 2),
    "lead_days": T.DecimalType(6, 2),
    "min_order_qty": T.DecimalType(18, 4),
}


def _zero(col: str, dtype: T.DataType = QTY_SUM) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(dtype)


def _total(cols: list[str], dtype: T.DataType = QTY_SUM) -> Column:
    expr = F.col(cols[0])
    for c in cols[1:]:
        expr = expr + F.col(c)
    return expr.cast(dtype)


# ---------------------------------------------------------------- history


def _excluded_peer_flag(movement: DataFrame, warehouse: DataFrame, codes) -> DataFrame:
    """Flag outgoing transfer rows whose receiving warehouse has an excluded code."""
    codes = list(codes or [])
    if not codes:
        return movement.withColumn("excluded", F.lit(False))
    dest = (
        warehouse.filter(F.col("warehouse_code").isin(codes))
        .select(F.col("warehouse_id").alias("peer_warehouse_id"))
        .distinct()
        .withColumn("excluded_dest", F.lit(True))
    )
    flagged = movement.join(dest, "peer_warehouse_id", "left")
    return flagged.withColumn(
        "excluded",
        F.coalesce(F.col("excluded_dest"), F.lit(False)) & (canonical_kind("kind") == "transfer"),
    ).drop("excluded_dest")


EXCLUDED_COLUMNS = ["movement_id", "doc_no", "line_no", "org_id", "warehouse_id", "item_id", "move_date",
                    "direction", "qty", "peer_warehouse_id"]


def exclude_destinations(movement: DataFrame, warehouse: DataFrame, codes) -> DataFrame:
    """Postings once each, without transfer documents into warehouses with a listed code.

    A transfer leg whose peer warehouse has a listed code marks its document;
    both legs of a marked document go (an anti join on doc_no, so nulls never
    drop anything); other postings with its number stay. Codes match exactly and no warehouse status applies; an
    empty list keeps every posting.
    """
    rows = distinct_movements(movement, [*EXCLUDED_COLUMNS, "kind"])
    codes = list(codes or [])
    if codes:
        dest = warehouse.filter(F.col("warehouse_code").isin(codes)).select(
            F.col("warehouse_id").alias("peer_warehouse_id")
        ).distinct()
        marked = (
            rows.filter(canonical_kind("kind") == "transfer")
            .join(dest, "peer_warehouse_id", "left_semi")
            .select("doc_no")
            .distinct()
        )
        # Hashing the few marked documents spares sorting all postings.
        marked = marked.select(F.col("doc_no").alias("marked_doc")).hint("shuffle_hash")
        leg = (rows["doc_no"] == F.col("marked_doc")) & (canonical_kind(rows["kind"]) == "transfer")
        rows = rows.join(marked, leg, "left_anti")
    return rows.select(*EXCLUDED_COLUMNS)


def movement_history(
    movement: DataFrame,
    as_of,
    warehouse: DataFrame | None = None,
    excluded_dest_codes=None,
    on_hand: DataFrame | None = None,
) -> DataFrame:
    """Per K with a movement dated on or before ``as_of``: out_1..out_10 and on_hand.

    out_i is the outbound quantity dated ``as_of - (10 - i)``; on_hand is the
    signed sum of every movement up to ``as_of``. Transfers into warehouses
    with an excluded code leave demand but still move stock.

    ``on_hand`` (K and on_hand, as of ``as_of``, for example the running
    stock table kept by the streaming job) replaces the sum over the whole
    ledger: only the ten history days are then read from ``movement``, and
    the keys are those of the stock table plus any with postings in the
    history days.
    """
    as_of = as_date(as_of)
    cols = [*PLAN_KEY, "move_date", "kind", "direction", "qty"]
    if excluded_dest_codes:
        cols.append("peer_warehouse_id")
    window = F.col("move_date") <= date_lit(as_of)
    if on_hand is not None:
        window = window & (F.col("move_date") > date_lit(as_of - dt.timedelta(days=HISTORY_DAYS)))
    m = distinct_movements(movement.filter(window), cols)
    if excluded_dest_codes:
        if warehouse is None:
            raise ValueError("excluded destinations need the warehouse table")
        m = _excluded_peer_flag(m, warehouse, excluded_dest_codes)
        demand = is_outbound() & ~F.col("excluded")
    else:
        demand = is_outbound()
    m = m.withColumn("day_no", F.lit(HISTORY_DAYS) - F.datediff(date_lit(as_of), F.col("move_date")))
    m = m.withColumn("demand_qty", F.when(demand & (F.col("day_no") >= 1), F.col("qty")))
    aggs = [F.sum(F.when(F.col("day_no") == i, F.col("demand_qty"))).alias(f"out_{i}") for i in range(1, 11)]
    if on_hand is None:
        aggs.append(F.sum(signed("qty")).alias("on_hand"))
        hist = m.groupBy(*PLAN_KEY).agg(*aggs)
    else:
        stock = on_hand.select(*PLAN_KEY, "on_hand").alias("s")
        outs = m.groupBy(*PLAN_KEY).agg(*aggs).alias("h")
        # A key part may be null; such a key is still one plan row, so the sides meet null-safely.
        same = [F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}")) for c in PLAN_KEY]
        hist = outs.join(stock, same, "full").select(
            *[F.coalesce(F.col(f"h.{c}"), F.col(f"s.{c}")).alias(c) for c in PLAN_KEY],
            *[F.col(f"h.{c}") for c in OUT], F.col("s.on_hand"),
        )
    return hist.select(*PLAN_KEY, *[_zero(c).alias(c) for c in OUT], _zero("on_hand").alias("on_hand"))


def daily_outbound(movement: DataFrame, as_of) -> DataFrame:
    """Ten zero-filled daily outbound quantities per K, one row per day_no 1..10."""
    as_of = as_date(as_of)
    hist = movement_history(movement, as_of)
    days = F.explode(F.array(*[F.struct(F.lit(i).alias("day_no"), F.col(c).alias("out_qty")) for i, c in enumerate(OUT, 1)]))
    return hist.select(*PLAN_KEY, days.alias("d")).select(
        *PLAN_KEY,
        F.col("d.day_no").alias("day_no"),
        F.date_sub(date_lit(as_of), F.lit(HISTORY_DAYS) - F.col("d.day_no")).alias("day"),
        F.col("d.out_qty").alias("out_qty"),
    )


def with_peak(plan: DataFrame) -> DataFrame:
    """Peak outbound: the largest of the ten daily totals, never negative."""
    return plan.withColumn("peak", F.greatest(*[F.col(c) for c in OUT]).cast(QTY_SUM))


def peak_outbound(movement: DataFrame, as_of) -> DataFrame:
    """Peak daily outbound per K and the first day it was reached (1 when all are 0)."""
    hist = with_peak(movement_history(movement, as_of))
    first_day = F.coalesce(*[F.when(F.col(c) == F.col("peak"), F.lit(i)) for i, c in enumerate(OUT, 1)])
    return hist.select(*PLAN_KEY, "peak", first_day.alias("peak_day_no"))


def on_hand_snapshot(movement: DataFrame, as_of) -> DataFrame:
    """Signed ledger sum per K up to ``as_of``; amounts skip nulls."""
    m = distinct_movements(
        movement.filter(F.col("move_date") <= date_lit(as_of)),
        [*PLAN_KEY, "direction", "qty", "amount"],
    )
    return m.groupBy(*PLAN_KEY).agg(
        F.sum(signed("qty")).cast(QTY_SUM).alias("on_hand"),
        F.sum(signed("amount")).cast(T.DecimalType(28, 2)).alias("amount_on_hand"),
    )


def on_hand_by_date(movement: DataFrame, dates) -> DataFrame:
    """Stock on hand per K as of each of ``dates``, from one pass over the ledger.

    One aggregate holds a conditional signed sum per date; its rows are then
    unfolded into (K, as_of, on_hand). A key appears for a date only when it
    has a posting on or before that date, as in a plan of that date.
    """
    days = sorted(as_date(d) for d in dates)
    m = distinct_movements(movement.filter(F.col("move_date") <= date_lit(days[-1])),
                           [*PLAN_KEY, "move_date", "direction", "qty"])
    aggs = []
    for i, d in enumerate(days):
        upto = F.col("move_date") <= date_lit(d)
        aggs += [F.sum(F.when(upto, signed("qty"))).alias(f"q{i}"), F.count(F.when(upto, 1)).alias(f"n{i}")]
    wide = m.groupBy(*PLAN_KEY).agg(*aggs)
    entries = F.array(*[F.struct(date_lit(d).alias("as_of"), F.col(f"q{i}").alias("on_hand"),
                                 F.col(f"n{i}").alias("n")) for i, d in enumerate(days)])
    out = wide.select(*PLAN_KEY, F.explode(entries).alias("e")).filter(F.col("e.n") > 0)
    return out.select(*PLAN_KEY, "e.as_of", _zero("e.on_hand").alias("on_hand"))


# ---------------------------------------------------------------- arrivals


def _inbound_day(as_of) -> Column:
    return F.datediff(F.col("due_date"), date_lit(as_of)) + 1


def inbound_wide(purchase_line: DataFrame, as_of) -> DataFrame:
    """Per K with a counted purchase line: inbound_1..inbound_16 (inbound_1 is always 0)."""
    lines = counted_purchase_lines(purchase_line, as_of).withColumn("day_no", _inbound_day(as_of))
    aggs = [F.sum(F.when(F.col("day_no") == i, F.col("open_qty"))).alias(f"inbound_{i}") for i in range(2, 17)]
    wide = lines.groupBy(*PLAN_KEY).agg(*aggs)
    return wide.select(
        *PLAN_KEY,
        F.lit(0).cast(QTY_SUM).alias("inbound_1"),
        *[_zero(c).alias(c) for c in INBOUND[1:]],
    )


def inbound_schedule(purchase_line: DataFrame, as_of) -> DataFrame:
    """Approved open quantity due on each plan day 2..16, long form, positive days only."""
    lines = counted_purchase_lines(purchase_line, as_of).withColumn("day_no", _inbound_day(as_of))
    lines = lines.filter(F.col("day_no").between(2, PROJECTION_DAYS))
    out = lines.groupBy(*PLAN_KEY, "day_no", "due_date").agg(F.sum("open_qty").cast(QTY_SUM).alias("inbound_qty"))
    return out.filter(F.col("inbound_qty") > 0).select(*PLAN_KEY, "day_no", "due_date", "inbound_qty")


def next_deliveries(purchase_line: DataFrame, as_of, k: int = 3) -> DataFrame:
    """The ``k`` earliest expected delivery dates per K with their summed quantity.

    A top-k per group: Spark plans the rank filter as a group limit, so each
    task keeps at most ``k`` dates per key before the final window.
    """
    per_date = (
        counted_purchase_lines(purchase_line, as_of)
        .groupBy(*PLAN_KEY, "due_date")
        .agg(F.sum("open_qty").cast(QTY_SUM).alias("qty"))
    )
    w = Window.partitionBy(*PLAN_KEY).orderBy("due_date")
    ranked = per_date.withColumn("n", F.row_number().over(w))
    return ranked.filter(F.col("n") <= k).select(*PLAN_KEY, "n", "due_date", "qty")


# ---------------------------------------------------------------- inputs


def plan_inputs(
    movement: DataFrame,
    purchase_line: DataFrame,
    item_policy: DataFrame,
    as_of,
    warehouse: DataFrame | None = None,
    excluded_dest_codes=None,
    on_hand: DataFrame | None = None,
) -> DataFrame:
    """The wide plan input: one row per K with history, stock, arrivals and policy.

    A row exists for each K with a movement up to ``as_of`` or a counted
    purchase line. Missing numbers are 0, never null. The policy is looked up
    by item; a missing policy or null value is 0. ``on_hand`` is passed to
    ``movement_history``.
    """
    hist = movement_history(movement, as_of, warehouse, excluded_dest_codes, on_hand)
    inbound = inbound_wide(purchase_line, as_of)
    joined = hist.join(inbound, PLAN_KEY, "full")
    policy = item_policy.select("item_id", *POLICY)
    joined = joined.join(policy, "item_id", "left")
    return joined.select(
        *PLAN_KEY,
        *[_zero(c).alias(c) for c in OUT],
        _zero("on_hand").alias("on_hand"),
        *[_zero(c).alias(c) for c in INBOUND],
        *[_zero(c, POLICY_TYPES[c]).alias(c) for c in POLICY],
    )


def input_schema() -> T.StructType:
    """Columns of the plan inputs, for reading stored ones."""
    fields = [(c, T.LongType()) for c in PLAN_KEY] + [(c, QTY_SUM) for c in [*OUT, "on_hand", *INBOUND]]
    return T.StructType([T.StructField(name, kind) for name, kind in [*fields, *POLICY_TYPES.items()]])


def plan_input_summary(inputs: DataFrame) -> DataFrame:
    """Plan inputs with their daily columns folded into totals, for review."""
    return inputs.select(
        *PLAN_KEY,
        _total(OUT).alias("out_total"),
        "on_hand",
        _total(INBOUND[1:]).alias("in_total"),
        *POLICY,
    )


# ---------------------------------------------------------------- derived


def demand_rates(plan: DataFrame) -> DataFrame:
    """Mean outbound of history days 5..9 and of days 1..10, before uplift.

    Day 10 is the plan date itself and days 1 to 4 are older history; the
    five-day mean deliberately uses only days 5 to 9.
    """
    base5 = (_total(OUT[4:9]) * dec("0.2")).cast(RATE)
    base10 = (_total(OUT) * dec("0.1")).cast(RATE)
    return plan.withColumn("base_5d", base5).withColumn("base_10d", base10)


def _uplift_factor() -> Column:
    return (dec(1) + F.col("uplift_pct") * dec("0.01")).cast(T.DecimalType(8, 4))


def apply_uplift(plan: DataFrame) -> DataFrame:
    """Scale both means by the manual uplift percentage, exactly."""
    factor = _uplift_factor()
    return plan.withColumn(
        "rate_5d", (F.col("base_5d").cast(T.DecimalType(28, 5)) * factor).cast(RATE)
    ).withColumn("rate_10d", (F.col("base_10d").cast(T.DecimalType(28, 5)) * factor).cast(RATE))


def project_inventory(plan: DataFrame) -> DataFrame:
    """Sixteen projected balances: stock, plus arrivals so far, less the rate per elapsed day.

    balance_i = on_hand + inbound_1 + ... + inbound_i - (i - 1) * rate_5d,
    held as one array column ``balances`` (element i-1 is day i). Balances are
    never clamped. The array is built as a running sum, one step per day
    (balance_i = balance_(i-1) + inbound_i - rate_5d), which is exact in the
    balance type since the rate and the balance share their scale; the
    higher-order function keeps the expression linear in the number of days,
    however often later steps refer to it.
    """
    rate = F.col("rate_5d").cast(BALANCE)
    first = (F.col("on_hand") + F.col(INBOUND[0])).cast(BALANCE)
    later = F.array(*[F.col(c).cast(BALANCE) for c in INBOUND[1:]])

    def step(acc: Column, arrived: Column) -> Column:
        return F.concat(acc, F.array((F.element_at(acc, -1) + arrived - rate).cast(BALANCE)))

    plan = plan.withColumn("balances", F.aggregate(later, F.array(first), step))
    return plan.withColumn("balance_16", F.element_at("balances", PROJECTION_DAYS))


def first_stockout(plan: DataFrame, as_of) -> DataFrame:
    """The least day 2..16 whose balance is strictly below peak, and its date.

    Day 1 never counts, a later arrival does not undo an earlier stockout, and
    a stockout before today is still reported.
    """
    short_after_day1 = F.transform("balances", lambda b, i: (i >= 1) & (b < F.col("peak")))
    pos = F.array_position(short_after_day1, True)
    plan = plan.withColumn("stockout_day_no", F.when(pos > 0, pos.cast("int")))
    return plan.withColumn("stockout_date", F.date_add(date_lit(as_of), F.col("stockout_day_no") - 1))


def safety_stock(plan: DataFrame) -> DataFrame:
    """The rate times the unrounded lead time, or the rate itself at lead time 0."""
    return plan.withColumn(
        "safety_stock",
        F.when(F.col("lead_days") == 0, F.col("rate_5d").cast(SAFETY)).otherwise(
            (F.col("rate_5d") * F.col("lead_days")).cast(SAFETY)
        ),
    )


def days_of_cover(plan: DataFrame) -> DataFrame:
    """Stock over rate, half-up to 6 places; 0 when the rate is 0; may be negative."""
    cover = F.try_divide(F.col("on_hand"), F.when(F.col("rate_5d") != 0, F.col("rate_5d")))
    return plan.withColumn("days_of_cover", F.coalesce(F.round(cover, 6), F.lit(0)).cast(COVER))


def reorder_date(plan: DataFrame) -> DataFrame:
    """Stockout date less the lead time in whole days (half to even); may be past."""
    plan = plan.withColumn("lead", whole_days("lead_days"))
    return plan.withColumn("reorder_date", F.date_sub(F.col("stockout_date"), F.col("lead")))


def purchase_flag(plan: DataFrame, today, horizon_days: int = DEFAULT_HORIZON) -> DataFrame:
    """True when a stockout exists at most ``horizon_days`` after today (past ones too)."""
    within = F.datediff(F.col("stockout_date"), date_lit(today)) <= horizon_days
    return plan.withColumn("purchase_flag", F.coalesce(F.col("stockout_date").isNotNull() & within, F.lit(False)))


def order_suggestion(plan: DataFrame, today) -> DataFrame:
    """Order date, quantity and arrival for flagged rows; null, 0, null otherwise.

    The order date is the later of the reorder date and today; the quantity
    is the larger of safety stock and the minimum order, which is a floor,
    not a pack multiple.
    """
    flag = F.col("purchase_flag")
    order_date = F.when(flag, F.greatest(F.col("reorder_date"), date_lit(today)))
    qty = F.when(flag, F.greatest(F.col("safety_stock"), F.col("min_order_qty").cast(SAFETY))).otherwise(F.lit(0))
    plan = plan.withColumn("order_date", order_date).withColumn("order_qty", qty.cast(SAFETY))
    return plan.withColumn("arrival_date", F.when(flag, F.date_add(F.col("order_date"), F.col("lead"))))


def calculate_plan(inputs: DataFrame, as_of, today=None, horizon_days: int = DEFAULT_HORIZON) -> DataFrame:
    """Every derived plan column from the wide plan inputs.

    The peak is taken from the history as it stands; it is never uplifted.
    The result keeps the inputs, so calculating again gives the same values.
    """
    today = as_of if today is None else today
    plan = with_peak(inputs)
    for step in (demand_rates, apply_uplift, project_inventory):
        plan = step(plan)
    plan = first_stockout(plan, as_of)
    plan = safety_stock(plan)
    plan = days_of_cover(plan)
    plan = reorder_date(plan)
    plan = purchase_flag(plan, today, horizon_days)
    return order_suggestion(plan, today)


PLAN_COLUMNS = [
    *PLAN_KEY,
    "peak",
    "on_hand",
    "rate_5d",
    "rate_10d",
    "balance_16",
    "stockout_date",
    "safety_stock",
    "days_of_cover",
    "reorder_date",
    "purchase_flag",
    "order_date",
    "order_qty",
    "arrival_date",
]


def override_values(plan_override: DataFrame) -> DataFrame:
    """The current hand-edited value of each policy field per plan row.

    Edits are ordered by (edited_at, override_id); each field takes the value
    of the last edit that set it, null when none did. Replaying the same
    edits changes nothing.
    """
    order = F.struct("edited_at", "override_id")
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in POLICY]
    return plan_override.groupBy(*PLAN_KEY).agg(
        *aggs,
        F.count(F.lit(1)).alias("edits"),
        F.max("edited_at").alias("last_edited_at"),
    )


def apply_overrides(inputs: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Replace policy values by the planners' current edits; edits without a plan row are ignored."""
    if overrides is None:
        return inputs
    edits = overrides.select(*PLAN_KEY, *[F.col(c).alias(f"edit_{c}") for c in POLICY])
    joined = inputs.join(edits, PLAN_KEY, "left")
    for c in POLICY:
        joined = joined.withColumn(c, F.coalesce(F.col(f"edit_{c}"), F.col(c)).cast(POLICY_TYPES[c]))
    return joined.drop(*[f"edit_{c}" for c in POLICY])


def unusable_stock(movement: DataFrame, movement_place: DataFrame, as_of) -> DataFrame:
    """Stock per plan key that can't be issued, being under inspection or blocked: ``unusable_qty``, above 0 only."""
    rows = distinct_movements(movement.filter(F.col("move_date") <= date_lit(as_of)), [*PLAN_KEY, "direction", "qty"])
    held = movement_place.filter(F.lower(F.trim("stock_status")).isin("inspection", "blocked")).select("movement_id").distinct()
    totals = rows.join(held, "movement_id", "left_semi").groupBy(*PLAN_KEY).agg(F.sum(signed("qty")).cast(QTY_SUM).alias("unusable_qty"))
    return totals.filter("unusable_qty > 0")


def hidden_stockouts(plan: DataFrame, unusable: DataFrame, as_of, today=None, horizon_days: int = DEFAULT_HORIZON) -> DataFrame:
    """Rows of a calculated plan whose stockout comes earlier once unusable stock doesn't count.

    The plan is calculated again from the inputs that it holds, with less stock
    on hand. ``order_date`` and ``order_qty`` are suggested for the earlier date.
    """
    stated = plan.join(unusable, PLAN_KEY).select(
        *input_schema().names, F.col("on_hand").alias("stated_on_hand"), "unusable_qty", F.col("stockout_date").alias("stated_date")
    )
    usable = stated.withColumn("on_hand", (F.col("on_hand") - F.col("unusable_qty")).cast(QTY_SUM))
    again = calculate_plan(usable, as_of, today, horizon_days).filter(~F.col("stockout_date").eqNullSafe(F.col("stated_date")))
    return again.select(
        *PLAN_KEY, F.col("stated_on_hand").alias("on_hand"), "unusable_qty", F.col("stated_date").alias("stockout_date"),
        F.col("stockout_date").alias("usable_stockout_date"), "order_date", "order_qty",
    )


def recalculate_plan(
    inputs: DataFrame,
    as_of,
    today=None,
    horizon_days: int = DEFAULT_HORIZON,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Recompute the plan from stored inputs after hand edits to uplift, lead time and minimum order."""
    return calculate_plan(apply_overrides(inputs, overrides), as_of, today, horizon_days)


def inventory_projection(plan: DataFrame, as_of) -> DataFrame:
    """Long form of the projection: one row per K and day 1..16 with balance and short flag."""
    out = plan.select(*PLAN_KEY, "peak", F.posexplode("balances").alias("pos", "balance"))
    return out.select(
        *PLAN_KEY,
        (F.col("pos") + 1).alias("day_no"),
        F.date_add(date_lit(as_of), F.col("pos")).alias("day"),
        "balance",
        (F.col("balance") < F.col("peak")).alias("short"),
    )


def shortage_days(plan: DataFrame) -> DataFrame:
    """Days below peak on rows with a stockout, day 1 included; marks the stockout day.

    The short days are picked inside the array before it is exploded, so no
    filter on a derived column is left for the optimizer to push and re-infer
    through the plan's joins.
    """
    days = F.transform("balances", lambda b, i: F.struct((i + 1).alias("day_no"), (b < F.col("peak")).alias("short")))
    short = F.filter(days, lambda d: d["short"])
    out = plan.select(*PLAN_KEY, "stockout_day_no", F.explode(F.when(F.col("stockout_day_no").isNotNull(), short)).alias("d"))
    return out.select(
        *PLAN_KEY,
        F.col("d.day_no").alias("day_no"),
        (F.col("d.day_no") == F.col("stockout_day_no")).alias("is_stockout_day"),
    )


def urgent_orders(plan: DataFrame, today) -> DataFrame:
    """Flagged rows whose order must be placed today (reorder date today or past)."""
    return plan.filter(F.col("purchase_flag") & (F.col("order_date") == date_lit(today))).select(
        *PLAN_KEY, "stockout_date", "reorder_date", "order_qty", "arrival_date"
    )


def uplift_sensitivity(inputs: DataFrame, as_of, uplifts, today=None, horizon_days: int = DEFAULT_HORIZON) -> DataFrame:
    """Plan size, suggestions and total order quantity under uniform uplifts.

    The scenarios are exploded onto each plan row and evaluated in the same
    stage, so the inputs are scanned once however many scenarios there are.
    """
    scenarios = F.explode(F.array(*[dec(u).cast(POLICY_TYPES["uplift_pct"]) for u in uplifts]))
    cases = inputs.drop("uplift_pct").withColumn("uplift_pct", scenarios)
    plan = calculate_plan(cases, as_of, today, horizon_days)
    return plan.groupBy("uplift_pct").agg(
        F.count(F.lit(1)).alias("plan_rows"),
        F.count(F.when(F.col("purchase_flag"), 1)).alias("flagged"),
        F.sum("order_qty").cast(T.DecimalType(38, 11)).alias("total_order_qty"),
    )


def chosen_rows(plan: DataFrame, material: DataFrame, warehouse: DataFrame, item_codes=(), group_code=None,
                category_codes=(), warehouse_codes=()) -> DataFrame:
    """Rows (of a plan or of postings) with the chosen items and warehouses.

    An empty list or a null group means no restriction; filters combine with
    AND and codes match exactly. The filters run on the small master tables
    and reach the rows as semi joins.
    """
    items = material
    if item_codes:
        items = items.filter(F.col("item_code").isin(list(item_codes)))
    if group_code is not None:
        items = items.filter(F.col("group_code") == group_code)
    if category_codes:
        items = items.filter(F.col("category_code").isin(list(category_codes)))
    if items is not material:
        plan = plan.join(items.select("item_id"), "item_id", "left_semi")
    if warehouse_codes:
        places = warehouse.filter(F.col("warehouse_code").isin(list(warehouse_codes))).select("warehouse_id")
        plan = plan.join(places, "warehouse_id", "left_semi")
    return plan


def enrich_plan(plan: DataFrame, material: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Add item code, name, unit and warehouse code; a failed lookup keeps the row."""
    items = material.select("item_id", "item_code", "item_name", "unit_id", "unit_code", "unit_name")
    places = warehouse.select("warehouse_id", "warehouse_code")
    return plan.join(items, "item_id", "left").join(places, "warehouse_id", "left")


# Plan columns compared between stored plan dates.
HISTORY_FIELDS = ["stockout_date", "purchase_flag", "order_date", "order_qty", "arrival_date"]


def plan_history(snapshots: DataFrame) -> DataFrame:
    """Each stored plan row beside the same key's row in the previous stored plan.

    ``snapshots`` holds plan rows with their ``as_of``. The window is
    partitioned by the plan key and ordered by plan date, so a partition holds
    one row per stored date of one key, however large the plans are. A key
    missing from a date is compared with its latest earlier plan; its first
    plan has no previous values.
    """
    w = Window.partitionBy(*PLAN_KEY).orderBy("as_of")

    def prev(c: str) -> Column:
        return F.lag(c).over(w)

    return snapshots.select(
        *PLAN_KEY, "as_of", *HISTORY_FIELDS,
        prev("as_of").alias("prev_as_of"),
        prev("stockout_date").alias("prev_stockout_date"),
        prev("order_qty").alias("prev_order_qty"),
        F.datediff("stockout_date", prev("stockout_date")).alias("stockout_shift_days"),
        (F.col("order_qty") - prev("order_qty")).alias("order_qty_change"),
    )


def stockout_outcome(plan: DataFrame, movement: DataFrame, as_of, observed_to) -> DataFrame:
    """Each plan row's predicted stockout beside the first observed day its stock fell below the peak.

    The actual balance of a day starts from the plan's stock on hand and adds
    the signed postings (once each) dated after ``as_of`` up to that day. The
    postings are summed per key and day first; each plan row then gets one
    row per observed day, so the running balance is a window over at most the
    length of the observation, however many postings a key has.

    ``outcome`` is 'on_time', 'early' or 'late' when both dates exist (early:
    predicted before it happened), 'false_alarm' for a predicted stockout
    inside the observed days that did not happen, 'missed' for one that
    happened without a prediction, 'unverified' for a prediction after the
    observed days with none seen, and 'no_stockout' when neither exists.
    """
    start, end = as_date(as_of), as_date(observed_to)
    if end <= start:
        raise ValueError("observed_to must come after as_of")
    posted = distinct_movements(
        movement.filter((F.col("move_date") > date_lit(start)) & (F.col("move_date") <= date_lit(end))),
        [*PLAN_KEY, "move_date", "direction", "qty"],
    )
    net = posted.groupBy(*PLAN_KEY, "move_date").agg(F.sum(signed("qty")).alias("net"))
    days = plan.select(
        *PLAN_KEY, "peak", "on_hand", F.col("stockout_date").alias("predicted_stockout"),
        F.explode(F.sequence(date_lit(start + dt.timedelta(days=1)), date_lit(end))).alias("day"),
    )
    same = [days[c].eqNullSafe(net[c]) for c in PLAN_KEY] + [days["day"] == net["move_date"]]
    joined = days.join(net, same, "left").select(*[days[c] for c in PLAN_KEY], "peak", "on_hand",
                                                 "predicted_stockout", "day", "net")
    running = Window.partitionBy(*PLAN_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.col("on_hand") + F.sum(F.coalesce(F.col("net"), F.lit(0))).over(running)
    daily = joined.withColumn("balance", balance)
    out = daily.groupBy(*PLAN_KEY).agg(
        F.max("peak").alias("peak"), F.max("on_hand").alias("on_hand"),
        F.max("predicted_stockout").alias("predicted_stockout"),
        F.min(F.when(F.col("balance") < F.col("peak"), F.col("day"))).alias("actual_stockout"),
    )
    p, a = F.col("predicted_stockout"), F.col("actual_stockout")
    outcome = (
        F.when(a.isNull() & p.isNull(), "no_stockout")
        .when(a.isNull() & (p > date_lit(end)), "unverified")
        .when(a.isNull(), "false_alarm")
        .when(p.isNull(), "missed")
        .when(p == a, "on_time")
        .when(p < a, "early")
        .otherwise("late")
    )
    return out.select(*PLAN_KEY, "peak", "on_hand", "predicted_stockout", "actual_stockout",
                      F.datediff(p, a).alias("error_days"), outcome.alias("outcome"))


# ---------------------------------------------------------------- planner's sheet

SHEET_COLUMNS = [
    "org_id", "line_no", "warehouse_id", "warehouse_code", "item_id", "item_code", "item_name", "unit_name", "outbound",
    "rate_10d", "rate_5d", "uplift_pct", "on_hand", "inbound", "balances", "peak", "stockout_date", "safety_stock",
    "min_order_qty", "lead_days", "days_of_cover", "delivery_dates", "delivery_qtys", "reorder_date", "purchase_flag",
    "order_date", "order_qty", "arrival_date",
]
SHEET_LABELS = ["line_no", "warehouse_code", "item_code", "item_name", "unit_name", "outbound", "inbound",
                "delivery_dates", "delivery_qtys"]


def plan_sheet(plan: DataFrame, deliveries: DataFrame, material: DataFrame, warehouse: DataFrame) -> DataFrame:
    """The planner's sheet without line numbers: history, arrivals and deliveries as lists, ids with their names."""
    entry = F.struct("due_date", "qty")
    lists = deliveries.groupBy(*PLAN_KEY).agg(F.sort_array(F.collect_list(entry)).alias("d")).select(
        *PLAN_KEY, F.col("d.due_date").alias("delivery_dates"), F.col("d.qty").alias("delivery_qtys")
    )
    out = enrich_plan(plan.join(lists, PLAN_KEY, "left"), material, warehouse)
    for name, kind in (("delivery_dates", "array<date>"), ("delivery_qtys", "array<decimal(28,4)>")):
        out = out.withColumn(name, F.coalesce(name, F.array().cast(kind)))
    out = out.withColumn("outbound", F.array(*OUT)).withColumn("inbound", F.array(*INBOUND[1:]))
    return out.select(*[c for c in SHEET_COLUMNS if c != "line_no"])


def recalculate_sheet(sheet: DataFrame, as_of, today=None, horizon_days: int = DEFAULT_HORIZON,
                      overrides: DataFrame | None = None) -> DataFrame:
    """A stored sheet after hand edits, calculated from the history and arrivals it holds itself."""
    inputs = sheet.select(
        *PLAN_KEY, *SHEET_LABELS, "on_hand", *POLICY,
        *[F.get("outbound", F.lit(i)).alias(c) for i, c in enumerate(OUT)],
        F.lit(0).cast(QTY_SUM).alias(INBOUND[0]),
        *[F.get("inbound", F.lit(i)).alias(c) for i, c in enumerate(INBOUND[1:])],
    )
    return recalculate_plan(inputs, as_of, today, horizon_days, overrides).select(*SHEET_COLUMNS)


def surplus_before_purchase(plan: DataFrame) -> DataFrame:
    """Per organisation and item with a suggested order, how much other warehouses could give instead.

    A warehouse can give what stays above its peak on its lowest projected day.
    """
    wide = T.DecimalType(38, 11)
    spare = F.greatest(F.array_min("balances") - F.col("peak"), F.lit(0)).cast(BALANCE)
    out = plan.select("org_id", "item_id", "purchase_flag", "order_qty", spare.alias("spare")).groupBy("org_id", "item_id").agg(
        F.count_if("purchase_flag").alias("short_warehouses"),
        F.count_if(F.col("spare") > 0).alias("surplus_warehouses"),
        F.sum(F.when(F.col("purchase_flag"), F.col("order_qty"))).cast(wide).alias("suggested_qty"),
        F.sum("spare").cast(T.DecimalType(38, 9)).alias("surplus_qty"),
    ).filter("short_warehouses > 0")
    out = out.withColumn("transfer_qty", F.least("suggested_qty", F.col("surplus_qty").cast(wide)))
    return out.withColumn("purchase_qty", (F.col("suggested_qty") - F.col("transfer_qty")).cast(wide))


def supplier_lead_time(receipt_link: DataFrame, movement: DataFrame, purchase_line: DataFrame, item_policy: DataFrame) -> DataFrame:
    """Per item, the delay and the order-to-receipt time of its linked receipts, beside the policy's lead time."""
    receipts = distinct_movements(movement.filter(canonical_kind() == "receipt"), ["move_date"])
    lines = purchase_line.groupBy("line_id").agg(
        F.max_by("item_id", "revision").alias("item_id"), F.max_by("due_date", "revision").alias("due_date"),
        F.to_date(F.min_by("revised_at", "revision")).alias("ordered"),
    )
    linked = receipt_link.distinct().join(receipts, "movement_id").join(lines, "line_id")
    delay = F.datediff("move_date", "due_date")
    out = linked.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.count_if(delay > 0).alias("late_receipts"),
        F.avg(delay).alias("avg_delay_days"), F.max(delay).alias("max_delay_days"),
        F.avg(F.datediff("move_date", "ordered")).alias("avg_lead_days"),
    )
    return out.join(item_policy.select("item_id", F.col("lead_days").alias("policy_lead_days")), "item_id", "left")
