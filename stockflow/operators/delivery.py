"""Delivery matrices: how much of each item goes to each shop on a vehicle route.

The matrix is kept long (one cell per route, item, unit and shop) for as long
as possible. Its columns depend on the data, so only the presentation of a
single route is pivoted; the all-routes report and the exported sheets stay
in long or map form, where every route is one group of an aggregate and the
number of routes never turns into a number of jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import QTY_SUM
from stockflow.operators.layout import BUCKET_ROWS, bucketed_numbering

# Heading labels of the delivery sheets: item sequence, item name, unit and
# the row total; the sheet name is SHEET_PREFIX + route + SHEET_SUFFIX.
SEQ_LABEL = "序号"
NAME_LABEL = "品名"
UNIT_LABEL = "单位"
TOTAL_LABEL = "合计"
SHEET_PREFIX = "车辆号【"
SHEET_SUFFIX = "】"
# Caption prefixes of a sheet's route line and date line (each followed by two spaces).
ROUTE_CAPTION = "车辆线路号:"
DATE_CAPTION = "送货日期:"

CELL_KEYS = ["route_no", "item_id", "unit_id"]


def destination_label(shop_name: Column, stop_seq: Column) -> Column:
    """The heading of a destination: shop name (null read as '') + '-' + stop sequence."""
    return F.concat(F.coalesce(shop_name, F.lit("")), F.lit("-"), stop_seq.cast("string"))


def split_heading(heading: Column) -> tuple[Column, Column]:
    """Lower and upper heading rows: tokens 0 and 1 of the heading split at every '-'.

    Later tokens are lost and the upper row is null without a hyphen, as on
    the exported sheet; a name holding a hyphen thus spills into the upper row.
    """
    parts = F.split(heading, "-", -1)
    return F.get(parts, 0), F.get(parts, 1)


def destination_headers(route_stop: DataFrame) -> DataFrame:
    """Heading, lower and upper row text for every route stop."""
    heading = destination_label(F.col("shop_name"), F.col("stop_seq"))
    lower, upper = split_heading(heading)
    return route_stop.select("stop_id", heading.alias("heading"), lower.alias("lower"), upper.alias("upper"))


def delivery_cells(routed: DataFrame, material: DataFrame) -> DataFrame:
    """Cell rows per (route, item, unit, shop) and one total row per (route, item, unit).

    One aggregate over two grouping sets; the stop's sequence and the shop's
    name depend on the shop alone, so they ride along as grouping keys.
    Item attributes come from the item master by a left join.
    """
    keys = [*CELL_KEYS, "shop_id", "stop_seq", "shop_name"]
    grouped = routed.groupingSets([keys, CELL_KEYS], *keys).agg(
        F.sum("qty").cast(QTY_SUM).alias("qty"), F.grouping("shop_id").alias("g")
    )
    items = material.select("item_id", "item_seq", "item_code", "item_name")
    out = grouped.withColumn("is_total", F.col("g") == 1).join(items, "item_id", "left")
    return out.select("route_no", "item_id", "unit_id", "shop_id", "is_total", "stop_seq", "shop_name",
                      "item_seq", "item_code", "item_name", "qty")


def route_destinations(cells: DataFrame) -> DataFrame:
    """Per route: its destination labels ordered by (stop_seq, shop_id), colliding labels made unique.

    A route's destinations are its shops with demand, so the list is bounded
    by the stops one vehicle makes.
    """
    shops = cells.filter(~F.col("is_total")).select("route_no", "shop_id", "stop_seq", "shop_name").distinct()
    label = destination_label(F.col("shop_name"), F.col("stop_seq"))
    shops = shops.withColumn("label", label)
    clash = F.count(F.lit(1)).over(Window.partitionBy("route_no", "label")) > 1
    longer = F.concat(F.col("label"), F.lit("-"), F.col("shop_id").cast("string"))
    for _ in range(2):  # a lengthened label may equal the plain label of another shop
        shops = shops.withColumn("label", F.when(clash, longer).otherwise(F.col("label")))
    lists = shops.groupBy("route_no").agg(
        F.sort_array(F.collect_list(F.struct("stop_seq", "shop_id", "label"))).alias("d")
    )
    return lists.select("route_no", F.col("d.label").alias("destinations"), F.col("d").alias("_stops"))


def unit_names(material: DataFrame) -> DataFrame:
    """One row per unit id with its code and name (the unit id determines both)."""
    return material.groupBy("unit_id").agg(F.min("unit_code").alias("unit_code"), F.min("unit_name").alias("unit_name"))


def delivery_matrix(cells: DataFrame, units: DataFrame) -> DataFrame:
    """One row per route, item and unit with its cells keyed by destination label and its total."""
    dests = route_destinations(cells)
    labels = dests.select("route_no", F.explode("_stops").alias("s")).select(
        "route_no", F.col("s.shop_id").alias("shop_id"), F.col("s.label").alias("label")
    )
    body = cells.filter(~F.col("is_total")).join(labels, ["route_no", "shop_id"], "inner")
    body = body.join(units, "unit_id", "left")
    rows = body.groupBy(*CELL_KEYS, "item_seq", "item_code", "item_name", "unit_code", "unit_name").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "qty"))).alias("cells"),
        F.sum("qty").cast(QTY_SUM).alias("total"),
    )
    return rows.join(dests.select("route_no", "destinations"), "route_no", "inner")


def matrix_totals(routed: DataFrame) -> DataFrame:
    """Each item and unit's total over a route's destinations, and the number of destinations."""
    per_shop = routed.groupBy("delivery_date", *CELL_KEYS, "shop_id").agg(F.sum("qty").alias("qty"))
    return per_shop.groupBy("delivery_date", *CELL_KEYS).agg(
        F.sum("qty").cast(QTY_SUM).alias("total"), F.count(F.lit(1)).alias("destinations")
    )


def sheet_name(route_no: Column) -> Column:
    return F.concat(F.lit(SHEET_PREFIX), route_no.cast("string"), F.lit(SHEET_SUFFIX))


def route_caption(route_no: Column) -> Column:
    return F.concat(F.lit(ROUTE_CAPTION + "  "), route_no.cast("string"))


def date_caption(delivery_date: Column) -> Column:
    return F.concat(F.lit(DATE_CAPTION + "  "), F.date_format(delivery_date, "yyyy-MM-dd"))


def sheet_captions(routes: DataFrame, delivery_date: Column) -> DataFrame:
    """Sheet name, route caption and date caption per route."""
    return routes.select(
        "route_no",
        sheet_name(F.col("route_no")).alias("sheet_name"),
        route_caption(F.col("route_no")).alias("route_caption"),
        date_caption(delivery_date).alias("date_caption"),
    )


def export_index(routes: DataFrame) -> DataFrame:
    """Numbered contents of the exported sheets: one entry per route, by route number.

    The input holds one row per exported route. Routes are numbered in
    ranges of route numbers, each range in its own task, plus the running
    count of the ranges before it, so no single task orders all routes.
    """
    bucket = F.floor(F.col("route_no") / BUCKET_ROWS)
    numbered = bucketed_numbering(routes, [], bucket, [F.col("route_no")], "sheet_no")
    numbered = numbered.withColumn("sheet_no", F.col("sheet_no").cast("int"))
    name = sheet_name(F.col("route_no"))
    return numbered.select(
        "sheet_no", "route_no", name.alias("sheet_name"),
        F.concat(F.col("sheet_no").cast("string"), F.lit("."), name).alias("entry"),
    )


def sheet_lines(matrix: DataFrame, delivery_date: Column) -> DataFrame:
    """Text lines of every route's sheet: two captions, two heading rows, one line per item.

    Item lines follow (item_seq nulls last, item_id, unit_id); each line is
    tab-separated with one cell per destination in the route's heading order
    and the total last. Lines are numbered within their route.
    """
    fixed_lower = F.array(F.lit(SEQ_LABEL), F.lit(NAME_LABEL), F.lit(UNIT_LABEL))
    fixed_upper = F.array(F.lit(""), F.lit(""), F.lit(""))
    tokens = F.transform("destinations", lambda d: F.split(d, "-", -1))
    lower = F.concat(fixed_lower, F.transform(tokens, lambda t: F.get(t, 0)), F.array(F.lit(TOTAL_LABEL)))
    upper = F.concat(fixed_upper, F.transform(tokens, lambda t: F.coalesce(F.get(t, 1), F.lit(""))), F.array(F.lit("")))
    heads = matrix.select("route_no", "destinations").dropDuplicates(["route_no"])
    texts = F.array(
        route_caption(F.col("route_no")), date_caption(delivery_date), F.array_join(upper, "\t"), F.array_join(lower, "\t")
    )
    head_lines = heads.select("route_no", F.posexplode(texts).alias("_head", "line"))
    values = F.transform("destinations", lambda d: F.coalesce(F.element_at("cells", d).cast("string"), F.lit("")))
    item_text = F.concat(
        F.array(F.coalesce(F.col("item_seq").cast("string"), F.lit("")), F.coalesce("item_name", F.lit("")),
                F.coalesce("unit_name", F.lit(""))),
        values,
        F.array(F.col("total").cast("string")),
    )
    item_lines = matrix.select("route_no", "item_seq", "item_id", "unit_id", F.array_join(item_text, "\t").alias("line"))
    # Numbering finished lines of both kinds at once clusters them by route, as the export needs them.
    order = [F.col("_head").asc_nulls_last(), F.col("item_seq").asc_nulls_last(), "item_id", "unit_id"]
    number = F.row_number().over(Window.partitionBy("route_no").orderBy(*order))
    lines = head_lines.unionByName(item_lines, allowMissingColumns=True)
    return lines.select("route_no", number.alias("line_no"), "line")
