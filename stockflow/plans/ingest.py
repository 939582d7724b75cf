"""Ingest jobs: clean ledger and demand tables with quarantine, and posting quality reports.

The clean ledger is an insert-only table keyed by movement_id and
partitioned by move_date: a run appends only accepted postings whose id the
table does not hold yet (an anti join on the key), so a rerun or a re-sent
copy adds nothing, and an interrupted run is simply run again. Quarantine
rows are keyed by (movement_id, reason) the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import ingest as ig
from stockflow.operators import picking as pk
from stockflow.session import run_dir
from stockflow.sources.store import read_if_exists, replace_partitions
from stockflow.sources.tables import Tables

LATE_DAYS = 3


def insert_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], partition_by: list[str]) -> None:
    """Append the rows whose key the table at ``path`` does not hold yet.

    Rows of equal key are copies and so lie in one partition: only the
    partitions (days, reasons) that ``rows`` names are searched for their keys.

    Rows are rebalanced on the partition columns before the write, so each
    partition folder gets files of the advisory shuffle size instead of one
    small file from every task; adaptive execution splits a partition value
    that holds a large share of the rows over several tasks.
    """
    current = read_if_exists(spark, path, rows.schema)
    if current is not None:
        for column in partition_by:
            values = [r[0] for r in rows.select(column).distinct().collect()]
            current = current.filter(F.col(column).isin([v for v in values if v is not None]) | F.col(column).isNull())
        held = current.select(*[F.col(k).alias(f"_held_{k}") for k in keys]).distinct()
        rows = rows.join(held, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys]), "left_anti")
    rows.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def store_checked(spark: SparkSession, checked: DataFrame, target: str) -> None:
    """Insert postings from ``check_movements`` into ``target``/ledger and ``target``/quarantine, each once."""
    accepted = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason").dropDuplicates(["movement_id"])
    rejected = checked.filter(F.col("reject_reason").isNotNull()).dropDuplicates(["movement_id", "reject_reason"])
    insert_new(spark, rejected, f"{target}/quarantine", ["movement_id", "reject_reason"], ["reject_reason"])
    insert_new(spark, accepted, f"{target}/ledger", ["movement_id"], ["move_date"])


def ingest_movements(spark: SparkSession, movement: DataFrame, warehouse: DataFrame, material: DataFrame,
                     target: str) -> DataFrame:
    """Merge raw postings into ``target``/ledger and ``target``/quarantine; return the ledger."""
    checked = ig.check_movements(movement, warehouse, material)
    store_checked(spark, checked, target)
    return spark.read.schema(checked.drop("reject_reason").schema).parquet(f"{target}/ledger").select(*ig.MOVEMENT_COLUMNS)


def ingest_movements_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, source)
    return ingest_movements(spark, t.movement, t.warehouse, t.material, target or run_dir(spark, "ingest_movements"))


def shop_order_ingest(spark: SparkSession, tables: Tables, target: str) -> DataFrame:
    """Store accepted lines in ``target``/lines and rejected ones, with a reason, in ``target``/quarantine.

    Both are stored by delivery date. A rerun replaces every date that the raw
    table names, so a date whose lines all lost their approval is left empty.
    """
    routed_shops = pk.approved_stops(tables.route_header, tables.route_stop).select("shop_id")
    checked = ig.check_shop_orders(tables.shop_order, tables.material, routed_shops)
    # Each date gets one row without an id in both tables, since only dates with rows are replaced.
    dates = tables.shop_order.select("delivery_date").distinct()
    accepted = F.col("reject_reason").isNull()
    for name, rows in (("lines", checked.filter(accepted)), ("quarantine", checked.filter(~accepted))):
        replace_partitions(rows.unionByName(dates, allowMissingColumns=True), f"{target}/{name}", "delivery_date")
    stored = spark.read.schema(checked.schema).parquet(f"{target}/lines").filter(F.col("order_line_id").isNotNull())
    return stored.select(*ig.ORDER_COLUMNS, "stock_unit")


def shop_order_ingest_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return shop_order_ingest(spark, Tables(spark, source), target or run_dir(spark, "shop_order_ingest"))


def movement_quality_report_job(spark: SparkSession, source: str, late_days: int = LATE_DAYS) -> DataFrame:
    t = Tables(spark, source)
    return ig.movement_quality_report(t.movement, t.warehouse, t.material, late_days)


def late_postings_job(spark: SparkSession, source: str, late_days: int = LATE_DAYS) -> DataFrame:
    return ig.late_postings(Tables(spark, source).movement, late_days)


def transfer_pair_check_job(spark: SparkSession, source: str) -> DataFrame:
    return ig.transfer_pair_check(Tables(spark, source).movement)
