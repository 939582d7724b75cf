"""Delivery jobs: the all-routes delivery report, one route's matrix and its sheets.

Every route of a date is handled in one pass: cells and totals come from one
grouping-sets aggregate and the exported sheets from one partitioned write,
one folder per route. Only the two presentation views of a single route turn
destinations into columns; their number is bounded by the stops of one route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.columns import as_date, date_lit
from stockflow.operators import delivery as dv
from stockflow.operators import layout
from stockflow.operators import picking as pk
from stockflow.session import run_dir
from stockflow.sources.store import read_snapshot, scope_path, snapshot_schema, write_snapshot
from stockflow.sources.tables import Tables

DELIVERY_DATE = "2024-04-15"
ROUTE_NO = 1
REPORT_COLUMNS = ["route_no", "item_id", "unit_id", "shop_id", "is_total", "stop_seq", "shop_name", "item_seq",
                  "item_code", "item_name", "qty"]


def _org(org_id):
    """Organisation 0 means all, as on the report screen."""
    return None if org_id in (None, 0) else org_id


def routed(tables: Tables, delivery_date, org_id=None, route_no=None) -> DataFrame:
    cond = pk.demand_filter(delivery_date, _org(org_id))
    out = pk.route_demand(tables.shop_order, tables.route_header, tables.route_stop, cond, with_shop_name=True)
    if route_no is not None:
        out = out.filter(F.col("route_no") == F.lit(route_no))
    return out


def cells(tables: Tables, delivery_date=DELIVERY_DATE, org_id=None, route_no=None) -> DataFrame:
    return dv.delivery_cells(routed(tables, delivery_date, org_id, route_no), tables.material)


def matrix(tables: Tables, delivery_date=DELIVERY_DATE, org_id=None, route_no=None) -> DataFrame:
    return dv.delivery_matrix(cells(tables, delivery_date, org_id, route_no), dv.unit_names(tables.material))


def numbered_report(report: DataFrame) -> DataFrame:
    """Report rows numbered 1..N: by route, item order, then cells by stop with the total last."""
    order = [F.col("route_no"), F.col("item_seq").asc_nulls_last(), F.col("item_id"), F.col("unit_id"),
             F.col("is_total"), F.col("stop_seq"), F.col("shop_id")]
    return layout.bucketed_numbering(report, [], F.col("route_no"), order, "row_no")


def delivery_report_job(spark: SparkSession, source: str, target: str | None = None, delivery_date=DELIVERY_DATE,
                        org_id=None) -> DataFrame:
    """Snapshot the delivery report of a date with row numbers; a refresh replaces that date."""
    target = target or run_dir(spark, "delivery_report")
    report = numbered_report(cells(Tables(spark, source), delivery_date, org_id))
    scope = {"delivery_date": as_date(delivery_date), "org_scope": _org(org_id) or 0}
    write_snapshot(report, target, scope)
    schema = snapshot_schema(report, {"delivery_date": T.DateType(), "org_scope": T.LongType()})
    stored = read_snapshot(spark, target, schema).filter(
        (F.col("delivery_date") == date_lit(delivery_date)) & (F.col("org_scope") == F.lit(_org(org_id) or 0))
    )
    return stored.select(*REPORT_COLUMNS)


def delivery_matrix_job(spark: SparkSession, source: str, route_no=ROUTE_NO, delivery_date=DELIVERY_DATE,
                        org_id=None) -> DataFrame:
    m = matrix(Tables(spark, source), delivery_date, org_id, route_no)
    return m.select("item_id", "unit_id", "item_seq", "item_name", "cells", "total", "destinations")


def matrix_totals_job(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return dv.matrix_totals(pk.route_demand(t.shop_order, t.route_header, t.route_stop))


def destination_headers_job(spark: SparkSession, source: str) -> DataFrame:
    return dv.destination_headers(Tables(spark, source).route_stop)


def _route_labels(m: DataFrame) -> list[str]:
    """The destination labels of one route's matrix (bounded by the route's stops)."""
    row = m.select("destinations").first()
    return [] if row is None else list(row[0])


def _unique(names: list[str]) -> list[str]:
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(n if k == 0 else f"{n}#{k}")
        seen[n] = k + 1
    return out


def matrix_screen_view(m: DataFrame) -> DataFrame:
    """On-screen form of one route's matrix.

    Row id, item sequence, item code and unit code are hidden; name and unit
    take their display labels; every '-' is removed from the destination
    headings; the total comes last. Rows keep the item order.
    """
    labels = _route_labels(m)
    heads = _unique([label.replace("-", "") for label in labels])
    ordered = m.orderBy(F.col("item_seq").asc_nulls_last(), "item_id", "unit_id")
    return ordered.select(
        F.col("item_name").alias(dv.NAME_LABEL),
        F.col("unit_name").alias(dv.UNIT_LABEL),
        *[F.element_at("cells", F.lit(label)).alias(h) for label, h in zip(labels, heads)],
        F.col("total").alias(dv.TOTAL_LABEL),
    )


def matrix_export_view(m: DataFrame) -> DataFrame:
    """Export form of one route's matrix.

    Row id, item code and unit code are hidden; the item sequence stays; the
    sequence, name and unit take their display labels; headings keep their
    hyphens (the sheet splits them into two heading rows); source order.
    """
    labels = _route_labels(m)
    ordered = m.orderBy(F.col("item_seq").asc_nulls_last(), "item_id", "unit_id")
    return ordered.select(
        F.col("item_seq").alias(dv.SEQ_LABEL),
        F.col("item_name").alias(dv.NAME_LABEL),
        F.col("unit_name").alias(dv.UNIT_LABEL),
        *[F.element_at("cells", F.lit(label)).alias(label) for label in labels],
        F.col("total").alias(dv.TOTAL_LABEL),
    )


def first_route(tables: Tables, delivery_date, org_id=None):
    """The lowest route number with routed demand on a date (a one-row aggregate), or None."""
    return _routes(tables, delivery_date, org_id).agg(F.min("route_no")).first()[0]


def matrix_screen_view_job(spark: SparkSession, source: str, route_no=None, delivery_date=DELIVERY_DATE,
                           org_id=None) -> DataFrame:
    """The screen view of one route; by default the lowest route with demand that day."""
    t = Tables(spark, source)
    route_no = first_route(t, delivery_date, org_id) if route_no is None else route_no
    return matrix_screen_view(matrix(t, delivery_date, org_id, route_no))


def matrix_export_view_job(spark: SparkSession, source: str, route_no=None, delivery_date=DELIVERY_DATE,
                           org_id=None) -> DataFrame:
    """The export view of one route; by default the lowest route with demand that day."""
    t = Tables(spark, source)
    route_no = first_route(t, delivery_date, org_id) if route_no is None else route_no
    return matrix_export_view(matrix(t, delivery_date, org_id, route_no))


def export_route_sheets(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Write one tab-separated sheet per route under ``route_no=<n>``; return the lines read back.

    Lines are clustered by route and sorted within each task, so every route
    folder gets its lines in order; a rerun replaces the whole target.
    """
    out = lines.repartition("route_no").sortWithinPartitions("route_no", "line_no")
    writer = out.select("route_no", "line").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("route_no").text(target)
    back = spark.read.schema("value string, route_no int").text(target).select(
        "route_no", "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # Each piece of a file is read in order by one task. So only the pieces are numbered on, and no line has to move.
    pieces = back.groupBy("route_no", "_file", "_start").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("route_no").orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1
    placed = back.join(F.broadcast(pieces.select("_file", "_start", shift.alias("_shift"))), ["_file", "_start"])
    return placed.select("route_no", (F.col("_pos") + F.col("_shift")).cast("int").alias("line_no"), F.col("value").alias("line"))


def export_route_sheets_job(spark: SparkSession, source: str, target: str | None = None,
                            delivery_date=DELIVERY_DATE, org_id=None) -> DataFrame:
    """Export the sheets of a date, of one organisation or of all together.

    Each choice has its own folder, so a run for one organisation leaves the
    sheets of the others, and those of all together, as they are.
    """
    lines = dv.sheet_lines(matrix(Tables(spark, source), delivery_date, org_id), date_lit(delivery_date))
    target = target or run_dir(spark, "export_route_sheets")
    return export_route_sheets(spark, lines, scope_path(target, {"delivery_date": as_date(delivery_date), "org_scope": _org(org_id) or 0}))


def _routes(tables: Tables, delivery_date, org_id) -> DataFrame:
    return routed(tables, delivery_date, org_id).select("route_no").distinct()


def export_index_job(spark: SparkSession, source: str, delivery_date=DELIVERY_DATE, org_id=None) -> DataFrame:
    return dv.export_index(_routes(Tables(spark, source), delivery_date, org_id))


def sheet_captions_job(spark: SparkSession, source: str, delivery_date=DELIVERY_DATE, org_id=None) -> DataFrame:
    return dv.sheet_captions(_routes(Tables(spark, source), delivery_date, org_id), date_lit(delivery_date))
