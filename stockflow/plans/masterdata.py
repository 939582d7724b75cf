"""Master-data jobs: warehouse views, the item-maintenance key audit and dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import masterdata as md
from stockflow.sources import tables as src
from stockflow.sources.tables import Tables


def active_warehouses_job(spark: SparkSession, source: str) -> DataFrame:
    return src.active_warehouses(Tables(spark, source).warehouse)


def warehouse_names_job(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return src.warehouse_names(t.warehouse_name, t.warehouse)


def load_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """Register every table and derived view, then report each view's size."""
    return src.view_inventory(spark, source)


def item_slot_audit_job(spark: SparkSession, source: str) -> DataFrame:
    return md.duplicate_severity(Tables(spark, source).item_slot)


def key_frequencies_job(spark: SparkSession, source: str) -> DataFrame:
    return md.key_frequencies(Tables(spark, source).item_slot)


def route_stop_audit_job(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return md.repeated_stops(t.route_header, t.route_stop, t.route_stop_added)


def master_data_integrity_job(spark: SparkSession, source: str) -> DataFrame:
    """Every checked id reference that names no master record, with its raw row count."""
    t = Tables(spark, source)
    wh, mat = t.warehouse, t.material
    refs = [
        ("movement.warehouse_id", t.movement, "warehouse_id", wh, "warehouse_id"),
        ("movement.peer_warehouse_id", t.movement, "peer_warehouse_id", wh, "warehouse_id"),
        ("purchase_line.warehouse_id", t.purchase_line, "warehouse_id", wh, "warehouse_id"),
        ("plan_override.warehouse_id", t.plan_override, "warehouse_id", wh, "warehouse_id"),
        ("warehouse_name.warehouse_id", t.warehouse_name, "warehouse_id", wh, "warehouse_id"),
        ("movement.item_id", t.movement, "item_id", mat, "item_id"),
        ("purchase_line.item_id", t.purchase_line, "item_id", mat, "item_id"),
        ("shop_order.item_id", t.shop_order, "item_id", mat, "item_id"),
        ("plan_override.item_id", t.plan_override, "item_id", mat, "item_id"),
        ("shop_order.unit_id", t.shop_order, "unit_id", mat, "unit_id"),
        ("shop_order.shop_id", t.shop_order, "shop_id", t.route_stop, "shop_id"),
    ]
    return md.dangling_references(refs)
