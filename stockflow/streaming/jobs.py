"""Structured Streaming jobs: running stock, daily outbound, ingest, purchase-line CDC and pick totals.

Most jobs read their fact table as a stream of files, de-duplicate re-sent
rows in the stream's state store (keyed by the business id, so copies that
arrive in later batches are dropped too), aggregate with Spark's stateful
aggregation in update mode and put the changed keys into a keyed table with
``foreachBatch``, which rewrites only the parts of the table that they touch.
The checkpoint folder makes restarts resume from the last committed batch. A
replayed batch puts the same totals in place again, so no posting is ever
counted twice. The functions run with an ``availableNow``
trigger by default, which processes everything present and stops; pass
another trigger to keep them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import QTY_SUM, QTY_TOTAL, is_outbound, signed
from stockflow.operators import ingest as ig
from stockflow.operators import picking as pk
from stockflow.operators.clean import PLAN_KEY, PURCHASE_COLUMNS, current_purchase_lines
from stockflow.plans.ingest import store_checked
from stockflow.session import run_dir
from stockflow.sources.keyed import merge_by_key, read_keyed, upsert
from stockflow.sources.streams import stream_table
from stockflow.sources.tables import Tables

# Keeps de-duplication state off the JVM heap, so the set of seen ids can
# outgrow executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> None:
    writer = stream.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    writer.start().awaitTermination()


def _read_final(spark: SparkSession, path: str, schema) -> DataFrame:
    out = read_keyed(spark, path, schema)
    return out if out is not None else spark.createDataFrame([], schema)


def _postings(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, source, "movement", max_files).dropDuplicates(["movement_id"])


def on_hand_stream(spark: SparkSession, source: str, target: str | None = None, trigger: dict | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Running stock on hand, distinct movement count and last movement date per plan key."""
    _prepare(spark)
    target = target or run_dir(spark, "on_hand_stream")
    totals = _postings(spark, source, max_files).groupBy(*PLAN_KEY).agg(
        F.sum(signed("qty")).cast(QTY_TOTAL).alias("on_hand"),
        F.count(F.lit(1)).alias("movements"),
        F.max("move_date").alias("last_move_date"),
    )
    table = f"{target}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, table, PLAN_KEY, batch)

    _run(totals, handle, f"{target}/checkpoint", trigger)
    return _read_final(spark, table, totals.schema)


def negative_stock_stream(spark: SparkSession, source: str, target: str | None = None, trigger: dict | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Alerts for keys whose running stock is below zero; a key leaves when its stock recovers."""
    _prepare(spark)
    target = target or run_dir(spark, "negative_stock_stream")
    totals = _postings(spark, source, max_files).groupBy(*PLAN_KEY).agg(
        F.sum(signed("qty")).cast(QTY_TOTAL).alias("on_hand")
    )
    table = f"{target}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, table, PLAN_KEY, batch, keep=F.col("on_hand") < 0)

    _run(totals, handle, f"{target}/checkpoint", trigger)
    return _read_final(spark, table, totals.schema)


def daily_outbound_stream(spark: SparkSession, source: str, target: str | None = None, trigger: dict | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Outbound quantity per plan key and movement date; late postings update their own day."""
    _prepare(spark)
    target = target or run_dir(spark, "daily_outbound_stream")
    daily = (
        _postings(spark, source, max_files)
        .filter(is_outbound())
        .groupBy(*PLAN_KEY, "move_date")
        .agg(F.sum("qty").cast(QTY_TOTAL).alias("out_qty"))
    )
    table = f"{target}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, table, [*PLAN_KEY, "move_date"], batch)

    _run(daily, handle, f"{target}/checkpoint", trigger)
    return _read_final(spark, table, daily.schema)


def movement_ingest_stream(spark: SparkSession, source: str, target: str | None = None, trigger: dict | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Continuously load postings into the clean ledger and quarantine, exactly once per movement_id.

    Master tables are read as static frames. Each batch inserts only ids the
    ledger does not hold yet. So neither a re-sent copy nor a batch replayed
    after a failure adds anything, and no state store has to hold all ids.
    """
    target = target or run_dir(spark, "movement_ingest_stream")
    t = Tables(spark, source)
    checked = ig.check_movements(stream_table(spark, source, "movement", max_files), t.warehouse, t.material)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_checked(batch.sparkSession, batch, target)

    writer = checked.writeStream.foreachBatch(handle).option("checkpointLocation", f"{target}/checkpoint")
    writer.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
    schema = checked.drop("reject_reason").schema
    return spark.read.schema(schema).parquet(f"{target}/ledger").select(
        "movement_id", "org_id", "warehouse_id", "item_id", "move_date", "kind", "direction", "qty", "amount",
        "posted_at",
    )


def purchase_line_cdc_stream(spark: SparkSession, source: str, target: str | None = None,
                             trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Apply purchase-line revisions to the current-state table; the highest revision always wins."""
    target = target or run_dir(spark, "purchase_line_cdc_stream")
    revisions = stream_table(spark, source, "purchase_line", max_files).select(*PURCHASE_COLUMNS)
    table = f"{target}/current"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch.sparkSession, table, ["line_id"], batch, current_purchase_lines)

    writer = revisions.writeStream.foreachBatch(handle).option("checkpointLocation", f"{target}/checkpoint")
    writer.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
    return _read_final(spark, table, revisions.schema)


def route_pick_totals_stream(spark: SparkSession, source: str, target: str | None = None,
                             trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Pick totals per organisation, date, route, item and unit, kept current as demand lines arrive.

    Route sheets are read as static frames; each shop's chosen stop is joined
    to the de-duplicated approved lines in the stream.
    """
    _prepare(spark)
    target = target or run_dir(spark, "route_pick_totals_stream")
    t = Tables(spark, source)
    lines = (
        stream_table(spark, source, "shop_order", max_files)
        .filter(F.col("doc_status") == "C")
        .dropDuplicates(["order_line_id"])
        .select(*pk.DEMAND_COLUMNS)
    )
    stops = pk.shop_stops(t.route_header, t.route_stop).select("shop_id", "route_no")
    totals = lines.join(stops, "shop_id", "inner").groupBy(
        "org_id", "delivery_date", "route_no", "item_id", "unit_id"
    ).agg(F.sum("qty").cast(QTY_SUM).alias("qty"), F.count(F.lit(1)).alias("lines"))
    table = f"{target}/totals"
    keys = ["org_id", "delivery_date", "route_no", "item_id", "unit_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, table, keys, batch)

    _run(totals, handle, f"{target}/checkpoint", trigger)
    return _read_final(spark, table, totals.schema)
