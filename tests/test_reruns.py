"""Stored results after a second run into the same target, with rows gone since the first."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from stockflow.operators.replenishment import exclude_destinations
from stockflow.plans.delivery import export_route_sheets, export_route_sheets_job
from stockflow.plans.ingest import shop_order_ingest
from stockflow.plans.replenishment import scoped_plan
from stockflow.sources.keyed import merge_by_key
from stockflow.sources.store import read_if_exists, write_snapshot
from stockflow.sources.tables import Tables


def test_a_snapshot_drops_partitions_that_vanished(spark, tmp_path):
    target = str(tmp_path / "snapshot")
    rows = spark.createDataFrame([(1, 5), (2, 6)], "org_id long, v long")
    for day in ("2024-04-01", "2024-04-02"):
        write_snapshot(rows, target, {"as_of": dt.date.fromisoformat(day)}, ["org_id"])
    write_snapshot(rows.filter("org_id = 1"), target, {"as_of": dt.date(2024, 4, 2)}, ["org_id"])
    stored = {(str(r.as_of), r.org_id) for r in spark.read.parquet(target).collect()}
    assert stored == {("2024-04-01", 1), ("2024-04-01", 2), ("2024-04-02", 1)}


def test_route_sheets_of_vanished_routes_go(spark, tmp_path):
    lines = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "route_no int, line_no int, line string")
    export_route_sheets(spark, lines, str(tmp_path / "sheets"))
    again = export_route_sheets(spark, lines.filter("route_no = 1"), str(tmp_path / "sheets"))
    assert [(r.route_no, r.line) for r in again.collect()] == [(1, "a")]


def test_demand_lines_follow_a_withdrawn_route(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    first = shop_order_ingest(spark, tables, str(tmp_path)).count()
    assert first > 0

    class Withdrawn:
        shop_order, material, route_stop = tables.shop_order, tables.material, tables.route_stop
        route_header = tables.route_header.limit(0)

    assert shop_order_ingest(spark, Withdrawn, str(tmp_path)).count() == 0


def test_a_date_without_approved_lines_is_left_empty(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    first = shop_order_ingest(spark, tables, str(tmp_path))
    day = first.agg(F.min("delivery_date")).first()[0]
    kept = first.filter(F.col("delivery_date") != day).count()
    rejected = spark.read.parquet(str(tmp_path / "quarantine")).filter("order_line_id IS NOT NULL")
    assert rejected.count() > 0 and rejected.filter("reject_reason IS NULL").isEmpty()

    class Withdrawn:
        material, route_stop, route_header = tables.material, tables.route_stop, tables.route_header
        shop_order = tables.shop_order.filter(F.col("delivery_date") == day).withColumn("doc_status", F.lit("B"))

    assert shop_order_ingest(spark, Withdrawn, str(tmp_path)).count() == kept


def test_sheets_of_one_organisation_leave_the_others(spark, sf0001, tmp_path):
    every = export_route_sheets_job(spark, sf0001, str(tmp_path)).collect()
    org = Tables(spark, sf0001).shop_order.agg(F.min("org_id")).first()[0]
    one = export_route_sheets_job(spark, sf0001, str(tmp_path), org_id=org)
    assert 0 < one.count() < len(every)
    stored = spark.read.text(str(tmp_path / "delivery_date=2024-04-15" / "org_scope=0"))
    assert stored.count() == len(every)


def test_a_plan_scope_needs_an_organisation(spark, sf0001):
    with pytest.raises(ValueError, match="organisation"):
        scoped_plan(Tables(spark, sf0001), None)


def test_an_interrupted_merge_keeps_the_earlier_state(spark, tmp_path):
    target = str(tmp_path / "state")
    resolve = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    rows = lambda *r: spark.createDataFrame(list(r), "k long, v long")
    merge_by_key(spark, target, ["k"], rows((1, 1), (2, 2)), resolve)
    with pytest.raises(Exception):
        merge_by_key(spark, target, ["k"], rows((3, 3)), lambda r: resolve(r).withColumn("v", F.raise_error(F.lit("lost")).cast("long")))
    state = merge_by_key(spark, target, ["k"], rows((1, 5)), resolve)
    assert {(r.k, r.v) for r in state.collect()} == {(1, 5), (2, 2)}


def test_an_unreadable_table_is_an_error(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none"), "k long") is None
    (tmp_path / "table").mkdir()
    # Deliberately not a Parquet file.
    (tmp_path / "table" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        read_if_exists(spark, str(tmp_path / "table"), "k long").collect()


def test_other_postings_with_the_number_of_an_excluded_transfer_stay(spark):
    columns = (
        "movement_id long, doc_no string, line_no int, org_id long, warehouse_id long, item_id long, move_date date, "
        "direction int, qty decimal(18,4), peer_warehouse_id long, kind string"
    )
    rows = [(1, "D", 1, 1, 1, 1, None, -1, None, 9, " Transfer"), (2, "D", 2, 1, 9, 1, None, 1, None, 1, "transfer"), (3, "D", 3, 1, 1, 1, None, -1, None, None, "issue")]
    warehouse = spark.createDataFrame([(9, "CK")], "warehouse_id long, warehouse_code string")
    kept = exclude_destinations(spark.createDataFrame(rows, columns), warehouse, ["CK"])
    assert [r.movement_id for r in kept.collect()] == [3]


def test_copies_of_postings_are_removed_in_all_shuffle_partitions(spark):
    movement = spark.range(1000).selectExpr(
        "id AS movement_id", "'D' AS doc_no", "1 AS line_no", "1L AS org_id", "1L AS warehouse_id", "1L AS item_id", "DATE '2024-04-20' AS move_date",
        "-1 AS direction", "CAST(1 AS DECIMAL(18,4)) AS qty", "CAST(NULL AS LONG) AS peer_warehouse_id", "'issue' AS kind",
    )
    kept = exclude_destinations(movement.union(movement), None, [])
    tasks = kept.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert sum(t["count"] for t in tasks) == 1000


def test_postings_are_not_sorted_to_leave_out_excluded_transfers(spark, capsys):
    movement = spark.range(1000).selectExpr(
        "id AS movement_id", "CAST(id DIV 2 AS STRING) AS doc_no", "1 AS line_no", "1L AS org_id", "1L AS warehouse_id", "1L AS item_id",
        "DATE '2024-04-20' AS move_date", "-1 AS direction", "CAST(1 AS DECIMAL(18,4)) AS qty", "id % 10 AS peer_warehouse_id", "'transfer' AS kind",
    )
    warehouse = spark.createDataFrame([(9, "CK")], "warehouse_id long, warehouse_code string")
    kept = exclude_destinations(movement, warehouse, ["CK"])
    assert {r.movement_id % 10 for r in kept.collect()} == set(range(8))
    kept.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [doc_no#" in plan and "Sort [doc_no#" not in plan


def test_a_local_session_without_a_checkpoint_folder_stores_results(sf0001, tmp_path):
    (tmp_path / "spark-defaults.conf").write_text("")
    code = (
        "import sys\nfrom stockflow.session import local_session\nfrom stockflow.plans import replenishment\n"
        "print('rows', replenishment.replenishment_plan_job(local_session(2, 2), sys.argv[1]).count())"
    )
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", code, sf0001], env=env, cwd=root, capture_output=True, text=True, timeout=300)
    assert "rows" in run.stdout, run.stderr[-2000:]
