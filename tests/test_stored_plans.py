"""Stored stock, inputs and sheets: what a later run reuses, corrects or refuses to write.

All rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal as D

import pytest
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.operators import clean
from stockflow.operators.delivery import route_destinations
from stockflow.plans import ledger, picking, replenishment
from stockflow.sources.tables import Tables, read_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_late_posting_leaves_other_months_alone(spark, sf0001, tmp_path):
    movement = Tables(spark, sf0001).movement
    ledger.advance_stock_history(spark, movement, str(tmp_path))
    files = lambda: {str(f.relative_to(tmp_path)) for name in ("days", "openings") for f in (tmp_path / name).rglob("*.parquet")}
    before = files()
    late = movement.filter("move_date = '2024-03-05'").limit(1).withColumn("movement_id", F.lit(-1).cast("long"))
    ledger.advance_stock_history(spark, late, str(tmp_path))
    changed = {f.split("/part-")[0] for f in before ^ files()}
    assert changed == {"days/stock_month=2024-03-01", "openings/stock_month=2024-04-01"}


def test_recalculation_needs_no_postings_once_inputs_are_stored(spark, sf0001, tmp_path):
    first = rows(replenishment.recalculate_plan_job(spark, sf0001, str(tmp_path / "plan")))
    os.makedirs(tmp_path / "edits")
    os.symlink(f"{sf0001}/plan_override.parquet", tmp_path / "edits" / "plan_override.parquet")
    assert rows(replenishment.recalculate_plan_job(spark, str(tmp_path / "edits"), str(tmp_path / "plan"))) == first


def test_a_filtered_sheet_is_recalculated_from_itself(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    org, code = replenishment.smallest_org(tables.movement), tables.material.agg(F.min("category_code")).first()[0]
    sheet = replenishment.purchase_plan_sheet_job(spark, sf0001, str(tmp_path), org_id=org, category_codes=[code])
    assert sheet.count() > 0
    none = tables.plan_override.limit(0)
    assert rows(replenishment.recalculate_sheet(spark, str(tmp_path), sheet, none, org_id=org)) == rows(sheet)
    key = sheet.select("org_id", "warehouse_id", "item_id").first()
    edit = spark.createDataFrame([(1, *key, None, None, D(999999), 1, dt.datetime(2024, 4, 21))], schemas.PLAN_OVERRIDE)
    edited = replenishment.recalculate_sheet(spark, str(tmp_path), sheet, edit, org_id=org)
    changed = edited.filter("min_order_qty = 999999")
    assert [tuple(r) for r in changed.select("org_id", "warehouse_id", "item_id").collect()] == [tuple(key)]


def test_a_document_with_an_unknown_item_blocks_the_publish(spark, tmp_path):
    lines = spark.createDataFrame(
        [(1, dt.date(2024, 4, 15), 7, 1, 5, 2, D(3)), (1, dt.date(2024, 4, 15), 7, 2, 6, 2, D(3))],
        "org_id long, delivery_date date, route_no int, seq int, item_id long, unit_id long, qty decimal(28,4)",
    )
    material = spark.createDataFrame([(5, 2)], "item_id long, unit_id long")
    publish = lambda known: picking.publish_documents(
        spark, lines, "route", picking.ROUTE_DOC, known, str(tmp_path / "docs"), "2024-04-15")
    assert [(r.line_seq, r.item_id, r.problem) for r in publish(material).collect()] == [(2, 6, "unknown_item")]
    assert not (tmp_path / "docs").exists()
    assert publish(material.union(spark.createDataFrame([(6, 2)], "item_id long, unit_id long"))).count() == 1


def test_destination_labels_are_unique(spark):
    cells = spark.createDataFrame(
        [(1, 10, 1, "A", False), (1, 11, 1, "A", False), (1, 12, 10, "A-1", False)],
        "route_no int, shop_id long, stop_seq int, shop_name string, is_total boolean",
    )
    labels = route_destinations(cells).first().destinations
    assert len(set(labels)) == 3


def test_other_columns_than_declared_are_an_error(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "movement_id long, line_id string").write.parquet(str(tmp_path / "receipt_link.parquet"))
    with pytest.raises(ValueError, match="line_id: string, not bigint"):
        read_table(spark, str(tmp_path), "receipt_link")


@pytest.mark.parametrize("basis", ["warehouse_code", "category_code"])
def test_subtotals_by_another_basis_add_up_to_the_same_stock(spark, sf0001, basis):
    total = lambda df: df.filter("level = 'subtotal'").agg(F.sum("closing_qty"), F.sum("closing_amount")).first()
    other = ledger.filtered_stock_report_job(spark, sf0001, subtotal_by=basis, totals_only=True)
    assert other.filter("level = 'detail'").isEmpty()
    assert total(other) == total(ledger.filtered_stock_report_job(spark, sf0001))


def test_the_cost_split_covers_every_subtotal(spark, sf0001):
    report = ledger.filtered_cost_report(Tables(spark, sf0001))
    by_level = {r.level: r.amount for r in report.groupBy("level").agg(F.sum("closing_amount").alias("amount")).collect()}
    assert by_level["detail"] == by_level["subtotal"]


def test_the_recalculated_sheet_equals_a_recalculated_plan(spark, sf0001, tmp_path):
    sheet = replenishment.recalculated_plan_sheet_job(spark, sf0001, str(tmp_path / "a"))
    found = sheet.collect()
    assert any(r.edited for r in found) and not all(r.edited for r in found)
    columns = replenishment.RECALC_COLUMNS
    plan = replenishment.recalculate_plan_job(
        spark, sf0001, str(tmp_path / "b"), today=replenishment.SHEET_TODAY, horizon_days=replenishment.SHEET_HORIZON)
    assert rows(sheet.select(*columns)) == rows(plan.select(*columns))
    before = spark.read.parquet(str(tmp_path / "a" / "sheet")).select(*[c for c in sheet.columns if c != "edited"])
    same = sheet.filter("NOT edited").drop("edited")
    assert same.exceptAll(before).isEmpty()
    # A second run takes the stored sheet, so it needs the edits alone.
    os.makedirs(tmp_path / "edits")
    os.symlink(f"{sf0001}/plan_override.parquet", tmp_path / "edits" / "plan_override.parquet")
    again = replenishment.recalculated_plan_sheet_job(spark, str(tmp_path / "edits"), str(tmp_path / "a"))
    assert sorted(map(str, again.collect())) == sorted(map(str, found))


def test_a_plan_removes_copies_of_postings_in_all_shuffle_partitions(spark, sf0001, capsys):
    replenishment.build_inputs(Tables(spark, sf0001)).explain()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert re.search(rf"hashpartitioning\(movement_id#\d+L?, {partitions}\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_a_larger_ledger_is_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "movement")
    spark.range(1000).selectExpr("id AS movement_id", "1L AS org_id").write.parquet(path)
    size = sum(f.stat().st_size for f in (tmp_path / "movement").glob("*.parquet"))
    monkeypatch.setattr(clean, "PARTITION_BYTES", size // 50)
    once = clean.distinct_movements(spark.read.parquet(path), ["org_id"])
    tasks = once.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 50 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(t["count"] for t in tasks) == 1000


def test_a_refreshed_plan_recomputes_only_changed_keys(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    last = {n: tables[n].agg(F.max(c)).first()[0] - dt.timedelta(hours=30) for n, c in replenishment.ARRIVED.items()}

    class Earlier(dict):
        """The tables as they were some time ago."""

        __getattr__ = dict.__getitem__

    earlier = Earlier({n: tables[n].filter(F.col(c) < last[n]) for n, c in replenishment.ARRIVED.items()})
    first = replenishment.refresh_plan(spark, earlier, str(tmp_path), today="2024-04-20")
    full = replenishment.build_plan(tables, "2024-04-20").select(*first.columns)
    since = {n: t.isoformat() for n, t in last.items()}
    assert 0 < replenishment.changed_plan_keys(tables, since, full).count() < full.count()
    before = rows(first)
    refreshed = replenishment.refresh_plan(spark, tables, str(tmp_path), today="2024-04-20")
    assert rows(refreshed) == rows(full) != before


def test_hidden_stockouts_equal_a_plan_without_unusable_stock(spark, sf0001):
    """Both plans are built here from the ledger, the second with stock summed over usable postings in plain Python."""
    tables, held = Tables(spark, sf0001), {}
    status = {r.movement_id: (r.stock_status or "").strip().lower() for r in spark.read.parquet(f"{sf0001}/movement_place.parquet").collect()}
    for r in tables.movement.filter("move_date <= '2024-04-20'").dropDuplicates(["movement_id"]).collect():
        if status.get(r.movement_id) in ("inspection", "blocked"):
            key = (r.org_id, r.warehouse_id, r.item_id)
            held[key] = held.get(key, 0) + r.direction * r.qty
    plan = replenishment.build_plan(tables)
    stock = [(*k, r - max(held.get(tuple(k), 0), 0)) for *k, r in plan.select("org_id", "warehouse_id", "item_id", "on_hand").collect()]
    usable = spark.createDataFrame(stock, "org_id long, warehouse_id long, item_id long, on_hand decimal(28,4)")
    dates = lambda p: {(r.org_id, r.warehouse_id, r.item_id): (r.stockout_date, r.order_date, r.order_qty) for r in p.collect()}
    before, after = dates(plan), dates(replenishment.build_plan(tables, on_hand=usable))
    expected = {k: (before[k][0], *after[k], held[k]) for k in before if before[k][0] != after[k][0]}
    found = replenishment.hidden_stockouts_job(spark, sf0001).collect()
    assert expected and expected == {
        (r.org_id, r.warehouse_id, r.item_id): (r.stockout_date, r.usable_stockout_date, r.order_date, r.order_qty, r.unusable_qty) for r in found
    }
    assert all(r.stockout_date is None or r.usable_stockout_date < r.stockout_date for r in found)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_month_end_costing_equals_a_ledger_kept_by_hand(spark, request, folder):
    folder = request.getfixturevalue(folder)
    postings = {}
    for r in Tables(spark, folder).movement.filter("move_date <= '2024-04-30'").dropDuplicates(["movement_id"]).collect():
        if r.kind.strip().lower() != "transfer" or r.peer_org_id != r.org_id:
            postings.setdefault((r.org_id, r.item_id), []).append(r)
    expected, cents = set(), lambda value: value.quantize(D("0.01"), ROUND_HALF_UP)
    for key, rows_of_key in postings.items():
        old = [r for r in rows_of_key if r.move_date.year < 2024]
        qty, amount, cost = sum((r.direction * r.qty for r in old), D(0)), sum((r.direction * (r.amount or 0) for r in old), D(0)), D(0)
        for month in range(1, 5):
            here = [r for r in rows_of_key if (r.move_date.year, r.move_date.month) == (2024, month)]
            received, issued = sum((r.qty for r in here if r.direction == 1), D(0)), sum((r.qty for r in here if r.direction == -1), D(0))
            priced = [r for r in here if r.direction == 1 and r.amount is not None]
            posted, size = sum((r.amount for r in priced), D(0)), sum((r.qty for r in priced), D(0))
            if amount + posted > 0 and qty + size > 0:
                cost = ((amount + posted) / (qty + size)).quantize(D("0.000001"), ROUND_HALF_UP)
            into, out = posted + cents((received - size) * cost), cents(issued * cost)
            opening, qty, amount = (qty, amount), qty + received - issued, amount + into - out
            expected.add((*key, dt.date(2024, month, 1), *opening, received, into, cost, issued, out, qty, amount))
    found = ledger.month_end_costing_job(spark, folder).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
