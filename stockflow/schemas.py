"""Declared schemas of the raw tables.

Every job reads its inputs through these schemas, so a file whose types drift
fails at read time instead of producing silently different arithmetic.
Quantities are decimal(18,4), money decimal(18,2), times are timestamps
without zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(18, 4)
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WAREHOUSE = _struct(
    ("warehouse_id", T.LongType()),
    ("master_id", T.LongType()),
    ("warehouse_code", T.StringType()),
    ("org_id", T.LongType()),
    ("doc_status", T.StringType()),
    ("forbid_status", T.StringType()),
    ("creator_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("modifier_id", T.LongType()),
    ("modified_at", T.TimestampNTZType()),
)

WAREHOUSE_NAME = _struct(
    ("warehouse_id", T.LongType()),
    ("locale", T.StringType()),
    ("warehouse_name", T.StringType()),
)

MATERIAL = _struct(
    ("item_id", T.LongType()),
    ("item_code", T.StringType()),
    ("item_name", T.StringType()),
    ("item_seq", T.IntegerType()),
    ("group_code", T.StringType()),
    ("category_code", T.StringType()),
    ("unit_id", T.LongType()),
    ("unit_code", T.StringType()),
    ("unit_name", T.StringType()),
)

ITEM_POLICY = _struct(
    ("item_id", T.LongType()),
    ("lead_days", T.DecimalType(6, 2)),
    ("min_order_qty", QTY),
    ("uplift_pct", T.DecimalType(7, 2)),
    ("updated_at", T.TimestampNTZType()),
)

MOVEMENT = _struct(
    ("movement_id", T.LongType()),
    ("doc_no", T.StringType()),
    ("line_no", T.IntegerType()),
    ("org_id", T.LongType()),
    ("warehouse_id", T.LongType()),
    ("item_id", T.LongType()),
    ("move_date", T.DateType()),
    ("kind", T.StringType()),
    ("direction", T.IntegerType()),
    ("qty", QTY),
    ("amount", MONEY),
    ("peer_warehouse_id", T.LongType()),
    ("peer_org_id", T.LongType()),
    ("lot_no", T.StringType()),
    ("posted_at", T.TimestampNTZType()),
)

MOVEMENT_COST = _struct(
    ("movement_id", T.LongType()),
    ("cost_item", T.StringType()),
    ("amount", MONEY),
)

PURCHASE_LINE = _struct(
    ("line_id", T.LongType()),
    ("revision", T.IntegerType()),
    ("po_no", T.StringType()),
    ("org_id", T.LongType()),
    ("warehouse_id", T.LongType()),
    ("item_id", T.LongType()),
    ("due_date", T.DateType()),
    ("order_qty", QTY),
    ("open_qty", QTY),
    ("doc_status", T.StringType()),
    ("revised_at", T.TimestampNTZType()),
)

RECEIPT_LINK = _struct(
    ("movement_id", T.LongType()),
    ("line_id", T.LongType()),
)

ROUTE_HEADER = _struct(
    ("route_doc_id", T.LongType()),
    ("bill_no", T.StringType()),
    ("org_id", T.LongType()),
    ("doc_status", T.StringType()),
    ("created_at", T.TimestampNTZType()),
)

ROUTE_STOP = _struct(
    ("stop_id", T.LongType()),
    ("route_doc_id", T.LongType()),
    ("route_no", T.IntegerType()),
    ("batch_no", T.IntegerType()),
    ("shop_id", T.LongType()),
    ("shop_name", T.StringType()),
    ("stop_seq", T.IntegerType()),
)

ROUTE_STOP_ADDED = _struct(
    ("stop_id", T.LongType()),
    ("route_doc_id", T.LongType()),
    ("shop_id", T.LongType()),
    ("stop_seq", T.IntegerType()),
    ("added_at", T.TimestampNTZType()),
)

SHOP_ORDER = _struct(
    ("order_line_id", T.LongType()),
    ("order_no", T.StringType()),
    ("org_id", T.LongType()),
    ("shop_id", T.LongType()),
    ("item_id", T.LongType()),
    ("unit_id", T.LongType()),
    ("delivery_date", T.DateType()),
    ("qty", QTY),
    ("doc_status", T.StringType()),
    ("entered_at", T.TimestampNTZType()),
)

SHOP_ORDER_CHANGE = _struct(
    ("order_line_id", T.LongType()),
    ("revision", T.IntegerType()),
    ("qty", QTY),
    ("doc_status", T.StringType()),
    ("changed_at", T.TimestampNTZType()),
)

ITEM_SLOT = _struct(
    ("slot_id", T.LongType()),
    ("doc_id", T.LongType()),
    ("item_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("warehouse_seq", T.IntegerType()),
    ("item_seq", T.IntegerType()),
)

PLAN_OVERRIDE = _struct(
    ("override_id", T.LongType()),
    ("org_id", T.LongType()),
    ("warehouse_id", T.LongType()),
    ("item_id", T.LongType()),
    ("uplift_pct", T.DecimalType(7, 2)),
    ("lead_days", T.DecimalType(6, 2)),
    ("min_order_qty", QTY),
    ("edited_by", T.LongType()),
    ("edited_at", T.TimestampNTZType()),
)

TABLES: dict[str, T.StructType] = {
    "warehouse": WAREHOUSE,
    "warehouse_name": WAREHOUSE_NAME,
    "material": MATERIAL,
    "item_policy": ITEM_POLICY,
    "movement": MOVEMENT,
    "movement_cost": MOVEMENT_COST,
    "purchase_line": PURCHASE_LINE,
    "receipt_link": RECEIPT_LINK,
    "route_header": ROUTE_HEADER,
    "route_stop": ROUTE_STOP,
    "route_stop_added": ROUTE_STOP_ADDED,
    "shop_order": SHOP_ORDER,
    "shop_order_change": SHOP_ORDER_CHANGE,
    "item_slot": ITEM_SLOT,
    "plan_override": PLAN_OVERRIDE,
}
