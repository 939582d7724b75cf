"""Stock ledger roll-forwards: opening, received, issued and closing per chosen dimensions.

A summary is one hash aggregate over the postings dated up to the period
end, with conditional sums for the part before the period and the parts
inside it; partial aggregation runs before the shuffle, so a hot item or
warehouse is pre-summed in every task. Monthly roll-forwards bucket postings
by month in the same pass and build each key's month series from at most one
entry per month, so no window ever spans a key's raw postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.columns import AMOUNT_TOTAL, QTY_TOTAL, canonical_kind, date_lit, half_up_quotient
from stockflow.operators.clean import PLAN_KEY, distinct_movements

SUMMARY_KEY = PLAN_KEY
PARTS = ["opening", "received", "issued", "closing"]
SUMMARY_COLUMNS = [f"{p}_{m}" for p in PARTS for m in ("qty", "amount")]


def ledger_scope(movement: DataFrame, end=None, items: DataFrame | None = None, skip_internal: bool = False,
                 skip_adjustments: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Postings once each, up to ``end``, optionally of chosen items and without some kinds.

    ``items`` (a frame with item_id) restricts by a semi join. ``skip_internal``
    drops transfers whose peer organisation is the row's own;
    ``skip_adjustments`` drops adjustments, opening balances included. Kind
    comes back trimmed and lower case.
    """
    cols = columns or ["movement_id", "org_id", "warehouse_id", "item_id", "move_date", "kind", "direction", "qty",
                       "amount"]
    need = list(dict.fromkeys([*cols, "kind", "peer_org_id"] if skip_internal else [*cols, "kind"]))
    rows = movement if end is None else movement.filter(F.col("move_date") <= date_lit(end))
    rows = distinct_movements(rows, need).withColumn("kind", canonical_kind("kind"))
    if items is not None:
        rows = rows.join(items.select("item_id").distinct(), "item_id", "left_semi")
    if skip_internal:
        internal = (F.col("kind") == "transfer") & (F.col("peer_org_id") == F.col("org_id"))
        rows = rows.filter(~F.coalesce(internal, F.lit(False)))
    if skip_adjustments:
        rows = rows.filter(F.col("kind") != "adjustment")
    return rows.select(*cols)


def select_orgs(movement: DataFrame, org_ids=(), default_org=None) -> DataFrame:
    """Postings of the chosen organisations, or of ``default_org`` when none is chosen."""
    org_ids = list(org_ids or [])
    if org_ids:
        return movement.filter(F.col("org_id").isin(org_ids))
    if default_org is None:
        raise ValueError("no organisation chosen and no default organisation")
    return movement.filter(F.col("org_id") == F.lit(default_org))


def _in(start, end) -> Column:
    return F.col("move_date").between(date_lit(start), date_lit(end))


def stock_summary(rows: DataFrame, start, end, dims: list[str] = SUMMARY_KEY) -> DataFrame:
    """Roll-forward per ``dims`` over postings dated up to ``end`` (apply the end filter first).

    Opening is the signed sum before ``start``; received and issued are the
    +1 and -1 quantities inside the period; closing is opening plus received
    less issued. Amounts alike, null amounts counting 0.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(T.DecimalType(18, 2)))
    signed_qty = F.col("qty") * F.col("direction").cast(T.DecimalType(10, 0))
    signed_amount = amount * F.col("direction").cast(T.DecimalType(10, 0))
    before = F.col("move_date") < date_lit(start)
    inside = _in(start, end)
    zero_q, zero_a = F.lit(0).cast(QTY_TOTAL), F.lit(0).cast(AMOUNT_TOTAL)

    def total(value: Column, cond: Column, zero: Column, dtype) -> Column:
        return F.coalesce(F.sum(F.when(cond, value)).cast(dtype), zero)

    agg = rows.filter(F.col("move_date") <= date_lit(end)).groupBy(*dims).agg(
        total(signed_qty, before, zero_q, QTY_TOTAL).alias("opening_qty"),
        total(signed_amount, before, zero_a, AMOUNT_TOTAL).alias("opening_amount"),
        total(F.col("qty"), inside & (F.col("direction") == 1), zero_q, QTY_TOTAL).alias("received_qty"),
        total(amount, inside & (F.col("direction") == 1), zero_a, AMOUNT_TOTAL).alias("received_amount"),
        total(F.col("qty"), inside & (F.col("direction") == -1), zero_q, QTY_TOTAL).alias("issued_qty"),
        total(amount, inside & (F.col("direction") == -1), zero_a, AMOUNT_TOTAL).alias("issued_amount"),
    )
    return with_closing(agg).select(*dims, *SUMMARY_COLUMNS)


def with_closing(summary: DataFrame) -> DataFrame:
    """closing = opening + received - issued, for quantities and amounts."""
    return summary.withColumn(
        "closing_qty", (F.col("opening_qty") + F.col("received_qty") - F.col("issued_qty")).cast(QTY_TOTAL)
    ).withColumn(
        "closing_amount",
        (F.col("opening_amount") + F.col("received_amount") - F.col("issued_amount")).cast(AMOUNT_TOTAL),
    )


def unit_prices(summary: DataFrame, digits: int = 6) -> DataFrame:
    """Price of each part: amount over quantity, half-up to ``digits`` places, null at quantity 0."""
    for p in PARTS:
        summary = summary.withColumn(f"{p}_price", half_up_quotient(F.col(f"{p}_amount"), F.col(f"{p}_qty"), digits))
    return summary


def is_idle() -> Column:
    """True when received and issued quantities and amounts are all 0."""
    return ((F.col("received_qty") == 0) & (F.col("issued_qty") == 0) & (F.col("received_amount") == 0)
            & (F.col("issued_amount") == 0))


def hide_idle_rows(summary: DataFrame) -> DataFrame:
    """The summary without idle rows; a row whose receipts and issues cancel stays."""
    return summary.filter(~is_idle())


def attach_warehouse_code(report: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Add warehouse_code from the warehouse table, whatever its status; unknown warehouses drop out.

    The warehouse master is keyed by warehouse_id, so the inner join never
    multiplies rows; Spark broadcasts it when its measured size allows.
    """
    return report.join(warehouse.select("warehouse_id", "warehouse_code"), "warehouse_id", "inner")


def months(start, end) -> Column:
    """The first day of every calendar month from ``start``'s month to ``end``'s."""
    first = F.trunc(date_lit(start), "month")
    last = F.trunc(date_lit(end), "month")
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def _monthly_roll_forward(rows: DataFrame, start, end, keys: list[str],
                          measures: list[tuple[str, Column, T.DataType]]) -> DataFrame:
    """One row per key and month with opening, received, issued and closing of each measure.

    ``measures`` are (name, value, type): a value is summed signed by the
    posting's direction for the balance, and unsigned by direction for the
    month's receipts and issues. Postings are summed per key and month in one
    aggregate (everything before the first month falls into one opening
    bucket), so each key holds at most one entry per month; the month series
    and its running opening balance are then built from those entries with
    array functions in the same task, and no window spans a key's postings.
    """
    d = F.col("direction").cast(T.DecimalType(10, 0))
    first = F.trunc(date_lit(start), "month")
    bucket = F.when(F.col("move_date") < first, F.lit(None).cast("date")).otherwise(F.trunc("move_date", "month"))
    sums = []
    for name, value, dtype in measures:
        sums += [
            F.sum(value * d).cast(dtype).alias(f"net_{name}"),
            F.sum(F.when(F.col("direction") == 1, value)).cast(dtype).alias(f"received_{name}"),
            F.sum(F.when(F.col("direction") == -1, value)).cast(dtype).alias(f"issued_{name}"),
        ]
    per_month = rows.filter(F.col("move_date") <= date_lit(end)).withColumn("month", bucket).groupBy(
        *keys, "month").agg(*sums)
    fields = [c for c in per_month.columns if c not in keys]
    entries = per_month.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias("e"))

    def before(m, field, dtype):
        kept = F.filter("e", lambda x: x["month"].isNull() | (x["month"] < m))
        return F.aggregate(kept, F.lit(0).cast(dtype), lambda acc, x: (acc + F.coalesce(x[field], F.lit(0))).cast(dtype))

    def at(m, field, dtype):
        hit = F.filter("e", lambda x: x["month"] == m)
        return F.coalesce(F.get(F.transform(hit, lambda x: x[field]), 0), F.lit(0).cast(dtype))

    series = F.transform(months(start, end), lambda m: F.struct(
        m.alias("month"),
        *[before(m, f"net_{n}", t).alias(f"opening_{n}") for n, _, t in measures],
        *[at(m, f"received_{n}", t).alias(f"received_{n}") for n, _, t in measures],
        *[at(m, f"issued_{n}", t).alias(f"issued_{n}") for n, _, t in measures],
    ))
    out = entries.select(*keys, F.explode(series).alias("p")).select(*keys, "p.*")
    for name, _, dtype in measures:
        out = out.withColumn(
            f"closing_{name}",
            (F.col(f"opening_{name}") + F.col(f"received_{name}") - F.col(f"issued_{name}")).cast(dtype),
        )
    return out


def stock_summary_by_period(rows: DataFrame, start, end, dims: list[str] = SUMMARY_KEY) -> DataFrame:
    """Monthly roll-forward: one row per key and month, months without activity included."""
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(T.DecimalType(18, 2)))
    out = _monthly_roll_forward(rows, start, end, dims, [("qty", F.col("qty"), QTY_TOTAL),
                                                         ("amount", amount, AMOUNT_TOTAL)])
    return out.select(*dims, "month", *SUMMARY_COLUMNS)


def stock_subtotals(summary: DataFrame, totals_only: bool = False) -> DataFrame:
    """Detail rows with flagged subtotals per organisation and per warehouse.

    One aggregate over three grouping sets; ``grouping_id`` names the level.
    The closing price is recomputed on every row from its own sums.
    """
    sums = [F.sum(c).cast(QTY_TOTAL if c.endswith("qty") else AMOUNT_TOTAL).alias(c) for c in SUMMARY_COLUMNS]
    grouped = summary.groupingSets(
        [["org_id", "warehouse_id", "item_id"], ["org_id", "warehouse_id"], ["org_id"]],
        "org_id", "warehouse_id", "item_id",
    ).agg(*sums, F.grouping_id().alias("gid"))
    # grouping_id bits follow (org_id, warehouse_id, item_id): 0 detail, 1 warehouse, 3 organisation.
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "warehouse").otherwise("org")
    out = grouped.withColumn("level", level).withColumn("is_total", F.col("gid") != 0)
    if totals_only:
        out = out.filter(F.col("is_total"))
    out = out.withColumn("closing_price", half_up_quotient(F.col("closing_amount"), F.col("closing_qty")))
    return out


def with_subtotals(rows: DataFrame, group: list[str], detail: list[str], measures: list[str], totals_only: bool = False) -> DataFrame:
    """``rows`` as level 'detail' with one 'subtotal' row per ``group``, whose other ``detail`` keys are null.

    Where quantities are given, the closing price is computed anew on every row.
    """
    keys = list(dict.fromkeys([*group, *detail]))
    sums = [F.sum(c).cast(QTY_TOTAL if c.endswith("qty") else AMOUNT_TOTAL).alias(c) for c in measures]
    sets = [group] if totals_only else [keys, group]
    out = rows.groupingSets(sets, *keys).agg(*sums, F.grouping(detail[-1]).alias("_total"))
    out = out.withColumn("level", F.when(F.col("_total") == 1, "subtotal").otherwise("detail")).drop("_total")
    if "closing_qty" in measures:
        out = out.withColumn("closing_price", half_up_quotient(F.col("closing_amount"), F.col("closing_qty")))
    return out


def cost_rows(movement: DataFrame, movement_cost: DataFrame, end, dims: list[str] = SUMMARY_KEY) -> DataFrame:
    """Cost rows once each, with their movement's keys, date and direction, up to ``end``.

    One equi-join on movement_id against the postings once each; cost rows of
    unknown movements drop out.
    """
    moves = distinct_movements(
        movement.filter(F.col("move_date") <= date_lit(end)),
        ["movement_id", *dims, "move_date", "direction"],
    )
    costs = movement_cost.select("movement_id", "cost_item", "amount").distinct()
    return costs.join(moves, "movement_id", "inner")


def stock_cost_breakdown(movement: DataFrame, movement_cost: DataFrame, start, end,
                         dims: list[str] = SUMMARY_KEY) -> DataFrame:
    """The amount roll-forward split by cost item, over the cost rows of ``cost_rows``."""
    rows = cost_rows(movement, movement_cost, end, dims)
    d = F.col("direction").cast(T.DecimalType(10, 0))
    inside = _in(start, end)
    za = F.lit(0).cast(AMOUNT_TOTAL)
    out = rows.groupBy(*dims, "cost_item").agg(
        F.coalesce(F.sum(F.when(F.col("move_date") < date_lit(start), F.col("amount") * d)).cast(AMOUNT_TOTAL), za)
        .alias("opening_amount"),
        F.coalesce(F.sum(F.when(inside & (F.col("direction") == 1), F.col("amount"))).cast(AMOUNT_TOTAL), za)
        .alias("received_amount"),
        F.coalesce(F.sum(F.when(inside & (F.col("direction") == -1), F.col("amount"))).cast(AMOUNT_TOTAL), za)
        .alias("issued_amount"),
    )
    return out.withColumn(
        "closing_amount",
        (F.col("opening_amount") + F.col("received_amount") - F.col("issued_amount")).cast(AMOUNT_TOTAL),
    )


COST_COLUMNS = [f"{p}_amount" for p in PARTS]


def stock_summary_by_period_cost(movement: DataFrame, movement_cost: DataFrame, start, end,
                                 dims: list[str] = SUMMARY_KEY) -> DataFrame:
    """Monthly amount roll-forward per key and cost item, months without activity included.

    Each month's closing amount of a cost item is the next month's opening, so
    the months of a cost item add up to its period totals in
    ``stock_cost_breakdown``.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(T.DecimalType(18, 2)))
    keys = [*dims, "cost_item"]
    out = _monthly_roll_forward(cost_rows(movement, movement_cost, end, dims), start, end, keys,
                                [("amount", amount, AMOUNT_TOTAL)])
    return out.select(*keys, "month", *COST_COLUMNS)


def cost_components(rows: DataFrame, movement_cost: DataFrame) -> DataFrame:
    """Each posting's amount as its cost rows and, under a null ``cost_item``, what they leave unexplained.

    ``rows`` are postings once each. Their components add up to their amounts;
    a null amount counts 0, and cost rows of other postings are ignored.
    """
    costs = movement_cost.select("movement_id", "cost_item", "amount").distinct().groupBy("movement_id").agg(
        F.collect_list(F.struct("cost_item", "amount")).alias("costs"), F.sum("amount").alias("explained")
    )
    zero = F.lit(0).cast(T.DecimalType(18, 2))
    rest = F.coalesce("amount", zero) - F.coalesce("explained", zero)
    rest = F.when(rest != 0, F.array(F.struct(F.lit(None).cast("string").alias("cost_item"), rest.cast(T.DecimalType(18, 2)).alias("amount"))))
    parts = F.concat(F.coalesce("costs", F.array()), F.coalesce(rest, F.array()))
    others = [c for c in rows.columns if c != "amount"]
    return rows.join(costs, "movement_id", "left").select(*others, F.explode(parts).alias("part")).select(*others, "part.*")


def summary_by_component(components: DataFrame, start, end, dims: list[str] = SUMMARY_KEY) -> DataFrame:
    """Monthly amount roll-forward per key and cost component, months without activity included."""
    keys = [*dims, "cost_item"]
    out = _monthly_roll_forward(components, start, end, keys, [("amount", F.col("amount"), AMOUNT_TOTAL)])
    return out.select(*keys, "month", *COST_COLUMNS)


# Age buckets of the stock aging report, in days since receipt: (column, first day, last day or None).
AGE_BUCKETS = [("qty_0_30", 0, 30), ("qty_31_60", 31, 60), ("qty_61_90", 61, 90), ("qty_91_180", 91, 180),
               ("qty_over_180", 181, None)]


def stock_aging(rows: DataFrame, as_of, dims: list[str] = SUMMARY_KEY, buckets=AGE_BUCKETS) -> DataFrame:
    """On-hand stock per key split by the age of the receipts it comes from, first in first out.

    Issues consume the oldest receipts first, so the stock on hand is made of
    the latest receipts: walking a key's receipt days from the newest, each
    day contributes what it received, up to the stock not yet covered by
    newer days. Postings are summed per key and day before the window, so a
    key's window holds one row per posting day, however many postings a hot
    item has. Stock that the receipts cannot explain (for example after a
    negative issue) is reported as ``qty_unaged``. Only keys with positive
    stock on ``as_of`` appear.
    """
    day = F.col("move_date")
    per_day = rows.filter(day <= date_lit(as_of)).groupBy(*dims, "move_date").agg(
        F.sum(F.col("qty") * F.col("direction").cast(T.DecimalType(10, 0))).alias("net"),
        F.sum(F.when(F.col("direction") == 1, F.col("qty"))).alias("received"),
    )
    whole = Window.partitionBy(*dims)
    newer = Window.partitionBy(*dims).orderBy(day.desc()).rowsBetween(Window.unboundedPreceding, -1)
    layered = per_day.select(
        *dims, "move_date", F.coalesce(F.col("received"), F.lit(0)).alias("received"),
        F.sum("net").over(whole).alias("on_hand"),
        F.coalesce(F.sum("received").over(newer), F.lit(0)).alias("newer"),
    ).filter(F.col("on_hand") > 0)
    layer = F.least(F.col("received"), F.greatest(F.col("on_hand") - F.col("newer"), F.lit(0)))
    age = F.datediff(date_lit(as_of), day)
    zero = F.lit(0).cast(QTY_TOTAL)
    sums = []
    for name, first, last in buckets:
        inside = age >= first if last is None else age.between(first, last)
        sums.append(F.coalesce(F.sum(F.when(inside, layer)).cast(QTY_TOTAL), zero).alias(name))
    out = layered.groupBy(*dims).agg(
        F.max("on_hand").cast(QTY_TOTAL).alias("on_hand"), F.sum(layer).cast(QTY_TOTAL).alias("_aged"), *sums
    )
    unaged = (F.col("on_hand") - F.col("_aged")).cast(QTY_TOTAL).alias("qty_unaged")
    return out.select(*dims, "on_hand", *[name for name, _, _ in buckets], unaged)


def union_org_reports(reports: dict) -> DataFrame:
    """Tag each organisation's report with its id and append them all, duplicates kept."""
    tagged = [df.withColumn("org_id", F.lit(org).cast("bigint")) for org, df in reports.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def summary_display(summary: DataFrame, material: DataFrame, warehouse_name: DataFrame, locale: str = "zh_CN") -> DataFrame:
    """The summary with the item code and the warehouse's name in ``locale``; lookups never drop rows."""
    names = warehouse_name.filter(F.col("locale") == locale).select("warehouse_id", "warehouse_name").distinct()
    codes = material.select("item_id", "item_code")
    return summary.join(codes, "item_id", "left").join(names, "warehouse_id", "left")
