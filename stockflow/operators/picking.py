"""Pick lists: routed shop demand and what to pick per route, batch and in total.

Every shop stands on at most one chosen stop: among the stops of approved
route sheets, the one with the greatest (route_doc_id, stop_id). Demand lines
take that stop's route, batch and sequence through one equi-join on shop_id.
The per-shop choice is a hash aggregate with partial aggregation, so the few
shops that stand on sheets everywhere cost no more than any other.

Totals are grouped once: the batch totals and the all-batches total come from
one grouping-sets aggregate, so a date's demand is scanned and shuffled once
however many routes or batches it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import QTY_SUM, QTY_TOTAL, date_lit, is_blank, signed
from stockflow.operators.clean import approved_demand, distinct_movements

STOP_COLUMNS = ["stop_id", "route_doc_id", "org_id", "bill_no", "route_no", "batch_no", "shop_id", "shop_name",
                "stop_seq"]
DEMAND_COLUMNS = ["order_line_id", "org_id", "shop_id", "item_id", "unit_id", "delivery_date", "qty"]
ROUTED_COLUMNS = [*DEMAND_COLUMNS, "route_no", "batch_no", "stop_id", "stop_seq"]

# Label of the all-batches total document, and the version every pick document carries.
TOTAL_LABEL = "总计"
DOC_VERSION = "V1.0"


def approved_headers(route_header: DataFrame) -> DataFrame:
    """Route sheet headers whose status is exactly 'C'."""
    return route_header.filter(F.col("doc_status") == "C").select("route_doc_id", "org_id", "bill_no")


def approved_stops(route_header: DataFrame, route_stop: DataFrame) -> DataFrame:
    """Stops of approved route sheets with the sheet's organisation and bill number."""
    stops = route_stop.select("stop_id", "route_doc_id", "route_no", "batch_no", "shop_id", "shop_name", "stop_seq")
    return stops.join(approved_headers(route_header), "route_doc_id", "inner").select(*STOP_COLUMNS)


def route_list(route_header: DataFrame, route_stop: DataFrame) -> DataFrame:
    """Distinct vehicle routes of approved sheets, with no date or organisation filter."""
    stops = route_stop.select("route_doc_id", "route_no").join(
        approved_headers(route_header).select("route_doc_id"), "route_doc_id", "left_semi"
    )
    return stops.select("route_no").distinct()


def batch_list(route_header: DataFrame, route_stop: DataFrame) -> DataFrame:
    """An always-present empty choice, then each distinct approved batch number as text."""
    stops = route_stop.select("route_doc_id", "batch_no").join(
        approved_headers(route_header).select("route_doc_id"), "route_doc_id", "left_semi"
    )
    batches = stops.filter(F.col("batch_no").isNotNull()).select(F.col("batch_no").cast("string").alias("batch"))
    empty = route_stop.sparkSession.range(1).select(F.lit("").alias("batch"))
    return empty.unionByName(batches.distinct())


def shop_stops(route_header: DataFrame, route_stop: DataFrame) -> DataFrame:
    """One stop per shop: the greatest (route_doc_id, stop_id) among approved sheets."""
    stops = approved_stops(route_header, route_stop)
    chosen = stops.groupBy("shop_id").agg(
        F.max_by(F.struct("route_no", "batch_no", "stop_id", "stop_seq", "shop_name"),
                 F.struct("route_doc_id", "stop_id")).alias("s")
    )
    return chosen.select(
        "shop_id",
        F.col("s.route_no").alias("route_no"),
        F.col("s.batch_no").alias("batch_no"),
        F.col("s.stop_id").alias("stop_id"),
        F.col("s.stop_seq").alias("stop_seq"),
        F.col("s.shop_name").alias("shop_name"),
    )


def route_demand(shop_order: DataFrame, route_header: DataFrame, route_stop: DataFrame,
                 demand_filter: Column | None = None, with_shop_name: bool = False) -> DataFrame:
    """Approved demand lines, once each, with their shop's route, batch and stop.

    ``demand_filter`` restricts the order lines before de-duplication (a date,
    an organisation), so it reaches the Parquet scan. Shops without a stop
    are left out; quantities are never converted between units. With
    ``with_shop_name`` the chosen stop's shop name comes along.
    """
    orders = shop_order if demand_filter is None else shop_order.filter(demand_filter)
    demand = approved_demand(orders, DEMAND_COLUMNS)
    cols = [*ROUTED_COLUMNS, "shop_name"] if with_shop_name else ROUTED_COLUMNS
    return demand.join(shop_stops(route_header, route_stop), "shop_id", "inner").select(*cols)


def delivery_scope(routed: DataFrame, delivery_date, org_id=None, route_no=None, batch_no=None) -> DataFrame:
    """Routed demand of one date, optionally one organisation, route or batch (AND-ed)."""
    if delivery_date is None:
        raise ValueError("a delivery date is required")
    cond = F.col("delivery_date") == date_lit(delivery_date)
    if org_id is not None:
        cond = cond & (F.col("org_id") == F.lit(org_id))
    if route_no is not None:
        cond = cond & (F.col("route_no") == F.lit(route_no))
    if batch_no is not None:
        cond = cond & (F.col("batch_no") == F.lit(batch_no))
    return routed.filter(cond)


def demand_filter(delivery_date=None, org_id=None) -> Column | None:
    """Row filter on raw order lines for a date and organisation (None: no restriction)."""
    cond = None
    if delivery_date is not None:
        cond = F.col("delivery_date") == date_lit(delivery_date)
    if org_id is not None:
        c = F.col("org_id") == F.lit(org_id)
        cond = c if cond is None else cond & c
    return cond


def route_pick_totals(routed: DataFrame) -> DataFrame:
    """Quantity and line count per organisation, date, route, item and unit."""
    return routed.groupBy("org_id", "delivery_date", "route_no", "item_id", "unit_id").agg(
        F.sum("qty").cast(QTY_SUM).alias("qty"), F.count(F.lit(1)).alias("lines")
    )


def batch_pick_totals(routed: DataFrame) -> DataFrame:
    """Quantity per batch, and an all-batches total row (batch null, ``is_total``).

    One aggregate over two grouping sets. ``grouping(batch_no)`` tells the
    total apart from a group of lines whose batch is null; the latter are
    dropped, since they belong to no batch, but count in the total.
    """
    keys = ["org_id", "delivery_date", "item_id", "unit_id"]
    grouped = routed.groupingSets([[*keys, "batch_no"], keys], *keys, "batch_no").agg(
        F.sum("qty").cast(QTY_SUM).alias("qty"), F.grouping("batch_no").alias("g")
    )
    grouped = grouped.withColumn("is_total", F.col("g") == 1)
    grouped = grouped.filter(F.col("is_total") | F.col("batch_no").isNotNull())
    return grouped.select("org_id", "delivery_date", "batch_no", "is_total", "item_id", "unit_id", "qty")


def batch_label(batch: Column, total_label: str = TOTAL_LABEL) -> Column:
    """A batch as text; null, empty or all-space batches become the total label."""
    return F.when(is_blank(batch), F.lit(total_label)).otherwise(batch)


def labelled_batch_totals(totals: DataFrame, total_label: str = TOTAL_LABEL) -> DataFrame:
    """Batch totals with ``batch_label``: the batch number as text, or the total label."""
    text = F.when(~F.col("is_total"), F.col("batch_no").cast("string"))
    return totals.withColumn("batch_label", batch_label(text, total_label))


def route_load_summary(routed: DataFrame) -> DataFrame:
    """Header figures of each route's load per organisation and delivery date.

    Shops on the route, demand lines, pick lines (distinct item and unit) and
    the quantity per unit, since quantities of different units are never
    added: ``units`` lists the unit ids (a null unit first) and ``unit_qty``
    the quantity of each, in the same order. Demand is first summed per route, shop, item and unit with partial
    aggregation before the shuffle; every count and the per-unit totals then
    come from that much smaller frame, so a route that carries a third of all
    lines is pre-summed in every map task instead of arriving whole.
    """
    route = ["org_id", "delivery_date", "route_no"]
    cells = routed.groupBy(*route, "shop_id", "item_id", "unit_id").agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("lines")
    )
    shops = cells.groupBy(*route, "shop_id").agg(F.sum("lines").alias("lines")).groupBy(*route).agg(
        F.count(F.lit(1)).alias("shops"), F.sum("lines").alias("order_lines")
    )
    items = cells.groupBy(*route, "item_id", "unit_id").agg(F.sum("qty").alias("qty"))
    per_unit = items.groupBy(*route, "unit_id").agg(
        F.count(F.lit(1)).alias("pick_lines"), F.sum("qty").cast(QTY_SUM).alias("qty")
    )
    loads = per_unit.groupBy(*route).agg(
        F.sum("pick_lines").alias("pick_lines"),
        F.array_sort(F.collect_list(F.struct("unit_id", "qty")), _by_unit).alias("e"),
    )
    # Keys may be null (a line without a route or date), so the two halves meet null-safely.
    same = [shops[c].eqNullSafe(loads[c]) for c in route]
    return shops.join(loads, same, "inner").select(
        *[shops[c] for c in route], "shops", "order_lines", "pick_lines",
        F.transform("e", lambda x: x["unit_id"]).alias("units"),
        F.transform("e", lambda x: x["qty"]).alias("unit_qty"),
    )


def _by_unit(a: Column, b: Column) -> Column:
    """Order (unit_id, qty) entries by unit id, a null unit first."""
    x, y = a["unit_id"], b["unit_id"]
    return (F.when(x.isNull() & y.isNull(), 0).when(x.isNull(), -1).when(y.isNull(), 1)
            .when(x < y, -1).when(x > y, 1).otherwise(0))


def corrected_pick_lines(shop_order: DataFrame, shop_order_change: DataFrame, route_header: DataFrame,
                         route_stop: DataFrame) -> DataFrame:
    """Every pick line as published and as it stands after the shops' later changes.

    An order line counts with its highest approved revision, or its own
    quantity if there is none. Pick lists are published when the delivery date
    begins: ``published_qty`` knows the lines and changes entered before then,
    ``corrected_qty`` all of them. ``changed_lines`` counts the order lines
    whose two quantities differ. Revisions meet their order line in the one
    shuffle that also reduces them, whatever their order of arrival.
    """
    orders = approved_demand(shop_order, ["org_id", "shop_id", "item_id", "unit_id", "delivery_date", "qty", "entered_at"])
    approved = F.col("doc_status") == "C"
    changes = shop_order_change.filter(approved).select("order_line_id", "revision", F.col("qty").alias("new_qty"), "changed_at")
    in_time = F.col("changed_at") < F.col("delivery_date")
    lines = orders.join(changes, "order_line_id", "left").groupBy(*orders.columns).agg(
        F.max_by("new_qty", "revision").alias("latest"),
        F.max_by(F.when(in_time, F.col("new_qty")), F.when(in_time, F.col("revision"))).alias("early"),
    )
    known = F.col("entered_at") < F.col("delivery_date")
    lines = lines.withColumn("published", F.when(known, F.coalesce("early", "qty")).otherwise(0).cast(QTY_SUM))
    lines = lines.withColumn("corrected", F.coalesce("latest", "qty").cast(QTY_SUM))
    stops = shop_stops(route_header, route_stop).select("shop_id", "route_no")
    return lines.join(stops, "shop_id").groupBy("org_id", "delivery_date", "route_no", "item_id", "unit_id").agg(
        F.sum("published").cast(QTY_SUM).alias("published_qty"),
        F.sum("corrected").cast(QTY_SUM).alias("corrected_qty"),
        F.count_if(F.col("published") != F.col("corrected")).alias("changed_lines"),
    )


def pick_list_corrections(lines: DataFrame) -> DataFrame:
    """The pick lines whose quantity changed after publication, with what to do: add, drop or change."""
    action = F.when(F.col("published_qty") == 0, "add").when(F.col("corrected_qty") == 0, "drop").otherwise("change")
    return lines.filter(F.col("published_qty") != F.col("corrected_qty")).withColumn("action", action)


def pick_stock_check(routed: DataFrame, material: DataFrame, movement: DataFrame) -> DataFrame:
    """Whether the organisation's stock before each delivery date covers the demand of that date.

    Only demand in the item's stock unit is compared; ``uncompared_lines``
    counts the rest. Demand and stock changes are summed per day first, then
    one running sum per organisation and item gives the stock of every date.
    """
    key = ["org_id", "item_id"]
    units = material.select("item_id", F.col("unit_id").alias("stock_unit"))
    lines = routed.join(units, "item_id", "left")
    known = F.coalesce(F.col("unit_id") == F.col("stock_unit"), F.lit(False))
    demand = lines.groupBy(*key, F.col("delivery_date").alias("day")).agg(
        F.coalesce(F.sum(F.when(known, F.col("qty"))), F.lit(0)).cast(QTY_SUM).alias("demand_qty"),
        F.count(F.when(~known, 1)).alias("uncompared_lines"),
    )
    moves = distinct_movements(movement, [*key, "move_date", "direction", "qty"])
    stock = moves.groupBy(*key, F.col("move_date").alias("day")).agg(F.sum(signed("qty")).alias("change"))
    before = Window.partitionBy(*key).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    both = demand.unionByName(stock, allowMissingColumns=True)
    dated = both.withColumn("on_hand", F.coalesce(F.sum("change").over(before), F.lit(0)).cast(QTY_TOTAL))
    short = F.greatest(F.col("demand_qty") - F.greatest("on_hand", F.lit(0)), F.lit(0)).cast(QTY_SUM)
    return dated.filter("demand_qty IS NOT NULL").select(
        "org_id", F.col("day").alias("delivery_date"), "item_id", "demand_qty", "uncompared_lines", "on_hand", short.alias("short_qty")
    )
