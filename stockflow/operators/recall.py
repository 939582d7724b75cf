"""Where recalled goods can have gone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import QTY_TOTAL, canonical_kind, date_lit, signed
from stockflow.operators.clean import distinct_movements
from stockflow.session import shared_dir

PLACE = ["item_id", "warehouse_id"]


def reached_warehouses(received: DataFrame, transfers: DataFrame) -> DataFrame:
    """The earliest date on which each item of ``received`` can have reached each warehouse.

    ``received`` has ``item_id``, ``warehouse_id`` and ``reached_on``, once per
    place; ``transfers`` has ``item_id``, ``warehouse_id``, ``to_warehouse``
    and ``move_date``. A transfer carries the item on if it is dated on or
    after the item's arrival; transfers of one day can follow each other in any
    order. Each round follows the transfers out of the places reached earlier
    than known before, so there are at most as many rounds as warehouses.
    """
    shared_dir(received.sparkSession)
    reached = fresh = received.withColumn("_new", F.lit(True)).checkpoint(eager=True)
    while not fresh.isEmpty():
        onward = fresh.join(transfers, PLACE).filter("move_date >= reached_on").select(
            "item_id", F.col("to_warehouse").alias("warehouse_id"), F.col("move_date").alias("reached_on"), F.lit(True).alias("_new")
        )
        # A place is new when a transfer of this round beats every earlier arrival.
        known = F.min(F.when(~F.col("_new"), F.col("reached_on")))
        earliest = F.min("reached_on")
        reached = reached.withColumn("_new", F.lit(False)).unionByName(onward).groupBy(*PLACE).agg(
            earliest.alias("reached_on"), F.coalesce(earliest < known, F.lit(True)).alias("_new")
        ).checkpoint(eager=True)
        fresh = reached.filter("_new")
    return reached.drop("_new")


def recall_trace(movement: DataFrame, receipt_date) -> DataFrame:
    """Every warehouse that goods received on ``receipt_date`` can have reached, with what became of the item there.

    ``issued_qty`` is what the warehouse issued since the goods can have
    arrived, ``on_hand`` the item's whole stock there now. Lots are not told
    apart, so both are upper bounds for the recalled goods.
    """
    day, kind = date_lit(receipt_date), canonical_kind()
    later = distinct_movements(
        movement.filter((F.col("move_date") >= day) & (F.col("qty") > 0) & kind.isin("receipt", "transfer")),
        [*PLACE, "peer_warehouse_id", "move_date", "kind", "direction"],
    )
    received = later.filter((kind == "receipt") & (F.col("direction") == 1) & (F.col("move_date") == day))
    received = received.select(*PLACE, F.col("move_date").alias("reached_on")).distinct()
    sent = later.filter((kind == "transfer") & (F.col("direction") == -1) & F.col("peer_warehouse_id").isNotNull())
    sent = sent.select(*PLACE, F.col("peer_warehouse_id").alias("to_warehouse"), "move_date").distinct()
    transfers = sent.join(received.select("item_id").distinct(), "item_id", "left_semi")
    shared_dir(movement.sparkSession)
    reached = reached_warehouses(received, transfers.checkpoint(eager=True))

    postings = distinct_movements(movement, [*PLACE, "move_date", "kind", "direction", "qty"])
    # One row per place and day is all that the totals need.
    issued = F.when((kind == "issue") & (F.col("direction") == -1), F.col("qty"))
    days = postings.groupBy(*PLACE, "move_date").agg(F.sum(issued).alias("issued"), F.sum(signed("qty")).alias("net"))
    since = F.when(F.col("move_date") >= F.col("reached_on"), F.col("issued"))
    return reached.join(days, PLACE, "left").groupBy(*PLACE, "reached_on").agg(
        F.coalesce(F.sum(since), F.lit(0)).cast(QTY_TOTAL).alias("issued_qty"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(QTY_TOTAL).alias("on_hand"),
    )
