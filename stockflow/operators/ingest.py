"""Loading raw postings and demand lines into clean tables, with quarantine and data-quality checks.

Validation is a set of column predicates plus lookups against the master
tables (left joins to their distinct ids, which Spark broadcasts when their
measured size allows). Each rejected row carries the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import KINDS, canonical_kind

MOVEMENT_COLUMNS = ["movement_id", "doc_no", "line_no", "org_id", "warehouse_id", "item_id", "move_date", "kind",
                    "direction", "qty", "amount", "peer_warehouse_id", "peer_org_id", "lot_no", "posted_at"]
ORDER_COLUMNS = ["order_line_id", "order_no", "org_id", "shop_id", "item_id", "unit_id", "delivery_date", "qty"]


def _flag_known(df: DataFrame, master: DataFrame, key: str, master_key: str, flag: str) -> DataFrame:
    ids = master.select(F.col(master_key).alias(key)).distinct().withColumn(flag, F.lit(True))
    return df.join(ids, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def first_reason(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule that holds, or null when none does."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def check_movements(movement: DataFrame, warehouse: DataFrame, material: DataFrame) -> DataFrame:
    """Raw postings with canonical kind and ``reject_reason`` (null when the row is accepted)."""
    rows = movement.select(*MOVEMENT_COLUMNS).withColumn("kind", canonical_kind("kind"))
    rows = _flag_known(rows, warehouse, "warehouse_id", "warehouse_id", "_known_wh")
    rows = _flag_known(rows, material, "item_id", "item_id", "_known_item")
    rules = [
        ("unknown_kind", ~F.col("kind").isin(*KINDS) | F.col("kind").isNull()),
        ("bad_direction", ~F.col("direction").isin(1, -1) | F.col("direction").isNull()),
        ("negative_qty", F.col("qty") < 0),
        ("unknown_warehouse", ~F.col("_known_wh")),
        ("unknown_item", ~F.col("_known_item")),
        ("transfer_without_peer", (F.col("kind") == "transfer") & F.col("peer_warehouse_id").isNull()),
    ]
    return rows.withColumn("reject_reason", first_reason(rules)).select(*MOVEMENT_COLUMNS, "reject_reason")


def check_shop_orders(shop_order: DataFrame, material: DataFrame, routed_shops: DataFrame) -> DataFrame:
    """Approved demand lines once each, with ``stock_unit`` and ``reject_reason``.

    Lines of other statuses are skipped, not rejected. ``routed_shops`` holds
    the shops that stand on an approved route sheet.
    """
    lines = shop_order.filter(F.col("doc_status") == "C").select(*ORDER_COLUMNS).distinct()
    items = material.select("item_id", F.col("unit_id").alias("_stock_unit"), F.lit(True).alias("_known_item"))
    shops = routed_shops.select("shop_id").distinct().withColumn("_routed", F.lit(True))
    rows = lines.join(items, "item_id", "left").join(shops, "shop_id", "left")
    rules = [
        ("unknown_item", F.col("_known_item").isNull()),
        ("unrouted_shop", F.col("_routed").isNull()),
    ]
    rows = rows.withColumn("reject_reason", first_reason(rules))
    rows = rows.withColumn("stock_unit", F.coalesce(F.col("unit_id") == F.col("_stock_unit"), F.lit(False)))
    return rows.select(*ORDER_COLUMNS, "stock_unit", "reject_reason")


QUALITY_CHECKS = ["repeat_copy", "kind_not_canonical", "kind_unknown", "zero_qty", "null_amount", "late_posting",
                  "unknown_warehouse", "unknown_item"]


def late_days(posted_at: Column, move_date: Column) -> Column:
    """Calendar days from the movement date to the date it reached the ledger."""
    return F.datediff(F.to_date(posted_at), move_date)


def movement_quality_report(movement: DataFrame, warehouse: DataFrame, material: DataFrame,
                            late_after_days: int = 3) -> DataFrame:
    """Raw row counts per data problem, one row per check, always all checks.

    One aggregate computes every count; repeated copies are the rows beyond
    the first per movement_id, from a pre-aggregated count per id.
    """
    rows = _flag_known(movement, warehouse, "warehouse_id", "warehouse_id", "_known_wh")
    rows = _flag_known(rows, material, "item_id", "item_id", "_known_item")
    kind = F.col("kind")

    def n(cond: Column) -> Column:
        return F.count(F.when(F.coalesce(cond, F.lit(False)), 1))

    checks = rows.agg(
        n(kind != canonical_kind(kind)).alias("kind_not_canonical"),
        n(~canonical_kind(kind).isin(*KINDS)).alias("kind_unknown"),
        n(F.col("qty") == 0).alias("zero_qty"),
        n(F.col("amount").isNull()).alias("null_amount"),
        n(late_days(F.col("posted_at"), F.col("move_date")) > late_after_days).alias("late_posting"),
        n(~F.col("_known_wh")).alias("unknown_warehouse"),
        n(~F.col("_known_item")).alias("unknown_item"),
    )
    per_id = movement.groupBy("movement_id").agg(F.count(F.lit(1)).alias("c"))
    copies = per_id.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("rows")).select(
        F.lit("repeat_copy").alias("check"), "rows"
    )
    counted = [c for c in QUALITY_CHECKS if c != "repeat_copy"]
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in counted])
    return copies.unionByName(checks.select(F.explode(pairs).alias("p")).select("p.check", "p.rows"))


def late_postings(movement: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Postings that reached the ledger more than ``late_after_days`` after their date."""
    rows = movement.select("movement_id", "org_id", "warehouse_id", "item_id", "move_date", "posted_at").distinct()
    delay = late_days(F.col("posted_at"), F.col("move_date"))
    rows = rows.withColumn("delay_days", delay.cast("int")).filter(F.col("delay_days") > late_after_days)
    crosses = F.trunc(F.to_date("posted_at"), "month") > F.trunc("move_date", "month")
    return rows.withColumn("crosses_month", crosses)


def transfer_pair_check(movement: DataFrame) -> DataFrame:
    """Transfer documents whose legs do not mirror each other, with the first rule they break.

    Rules in order: exactly one outgoing and one incoming leg ('leg_count');
    equal item and quantity ('item_or_qty'); each leg's peer warehouse and
    organisation are the other leg's ('peer_mismatch'). One aggregate per
    document; a document has two legs, so no group is large.
    """
    legs = movement.select("movement_id", "doc_no", "kind", "direction", "item_id", "qty", "warehouse_id", "org_id",
                           "peer_warehouse_id", "peer_org_id").distinct()
    legs = legs.filter(canonical_kind("kind") == "transfer")

    def side(d: int, c: str) -> Column:
        return F.max(F.when(F.col("direction") == d, F.col(c)))

    docs = legs.groupBy("doc_no").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count(F.when(F.col("direction") == -1, 1)).alias("outs"),
        F.count(F.when(F.col("direction") == 1, 1)).alias("ins"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("qty").alias("qtys"),
        *[side(d, c).alias(f"{'o' if d == -1 else 'i'}_{c}") for d in (-1, 1)
          for c in ("warehouse_id", "org_id", "peer_warehouse_id", "peer_org_id")],
    )

    def same(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) == F.col(b), F.lit(False))

    mirrored = (same("o_peer_warehouse_id", "i_warehouse_id") & same("o_peer_org_id", "i_org_id")
                & same("i_peer_warehouse_id", "o_warehouse_id") & same("i_peer_org_id", "o_org_id"))
    problem = (
        F.when((F.col("legs") != 2) | (F.col("outs") != 1) | (F.col("ins") != 1), "leg_count")
        .when((F.col("items") != 1) | (F.col("qtys") != 1), "item_or_qty")
        .when(~mirrored, "peer_mismatch")
    )
    return docs.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select("doc_no", "legs", "problem")
