"""Streaming jobs over split inputs, re-sent copies and restarts, against the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockflow.operators import picking as pk
from stockflow.plans import ingest, replenishment
from stockflow.sources.tables import Tables
from stockflow.streaming import jobs
from tests.oracle import compare
from stockflow.streaming import jobs_sql


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def split_source(spark, sf001, tmp_path):
    """A copy of the tables with the fact tables split into many files, so streams see several batches."""
    src = str(tmp_path / "src")
    t = Tables(spark, sf001)
    for name in ("warehouse", "material", "route_header", "route_stop"):
        t[name].write.parquet(f"{src}/{name}.parquet")
    for name, key in (("movement", "movement_id"), ("shop_order", "order_line_id"), ("purchase_line", "line_id")):
        t[name].repartition(4, key).write.parquet(f"{src}/{name}.parquet")
    return src


def _resend(spark, sf001, src, name, fraction=0.2):
    """Append a file of exact copies of existing rows, as a later delivery of re-sent rows."""
    Tables(spark, sf001)[name].sample(fraction=fraction, seed=7).write.mode("append").parquet(f"{src}/{name}.parquet")


@pytest.mark.parametrize("job,sql", [
    (jobs.on_hand_stream, jobs_sql.ON_HAND_STREAM_SQL),
    (jobs.negative_stock_stream, jobs_sql.NEGATIVE_STOCK_STREAM_SQL),
    (jobs.daily_outbound_stream, jobs_sql.DAILY_OUTBOUND_STREAM_SQL),
    (jobs.movement_ingest_stream, jobs_sql.MOVEMENT_INGEST_STREAM_SQL),
])
def test_posting_streams_survive_batches_copies_and_restarts(spark, sf001, split_source, tmp_path, job, sql):
    target = str(tmp_path / "out")
    first = job(spark, split_source, target, max_files=1)
    assert compare(first, sf001, sql) == []
    _resend(spark, sf001, split_source, "movement")
    again = job(spark, split_source, target, max_files=1)
    assert compare(again, sf001, sql) == []
    rerun = job(spark, split_source, target, max_files=1)
    assert _rows(rerun) == _rows(again)


def test_ingest_stream_tells_copies_by_the_ledger(spark, split_source, tmp_path):
    target, postings = tmp_path / "out", spark.read.parquet(f"{split_source}/movement.parquet")
    # Made up: postings of an unknown kind, which are rejected.
    bad = postings.limit(5).withColumn("movement_id", -F.col("movement_id") - 1).withColumn("kind", F.lit("unknown"))
    bad.write.mode("append").parquet(f"{split_source}/movement.parquet")
    once = _rows(jobs.movement_ingest_stream(spark, split_source, str(target), max_files=2))
    assert spark.read.parquet(f"{target}/quarantine").count() == 5
    resent = spark.read.parquet(f"{split_source}/movement.parquet").filter("kind = 'unknown'").unionByName(postings.limit(500))
    resent.write.mode("append").parquet(f"{split_source}/movement.parquet")
    assert _rows(jobs.movement_ingest_stream(spark, split_source, str(target))) == once
    assert spark.read.parquet(f"{target}/quarantine").count() == 5
    # No list of all ids grows beside the ledger.
    assert not (target / "checkpoint" / "state").exists()


def test_purchase_line_cdc_applies_any_order(spark, sf001, split_source, tmp_path):
    target = str(tmp_path / "cdc")
    out = jobs.purchase_line_cdc_stream(spark, split_source, target, max_files=1)
    _resend(spark, sf001, split_source, "purchase_line", 0.5)
    out = jobs.purchase_line_cdc_stream(spark, split_source, target, max_files=1)
    assert compare(out, sf001, jobs_sql.PURCHASE_LINE_CDC_STREAM_SQL) == []
    batch = replenishment.purchase_line_current_job(spark, sf001, str(tmp_path / "batch")).drop("revisions")
    assert _rows(out) == _rows(batch.select(*out.columns))


def test_route_pick_totals_stream_equals_batch(spark, sf001, split_source, tmp_path):
    target = str(tmp_path / "picks")
    jobs.route_pick_totals_stream(spark, split_source, target, max_files=1)
    _resend(spark, sf001, split_source, "shop_order")
    out = jobs.route_pick_totals_stream(spark, split_source, target, max_files=1)
    t = Tables(spark, sf001)
    batch = pk.route_pick_totals(pk.route_demand(t.shop_order, t.route_header, t.route_stop))
    assert _rows(out) == _rows(batch.select(*out.columns))


def test_batch_ingest_is_idempotent(spark, odd, tmp_path):
    target = str(tmp_path / "ingest")
    first = _rows(ingest.ingest_movements_job(spark, odd, target))
    second = ingest.ingest_movements_job(spark, odd, target)
    assert _rows(second) == first
    assert second.select("movement_id").distinct().count() == len(first)
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert quarantine.count() > 0
    assert quarantine.groupBy("movement_id", "reject_reason").count().filter(F.col("count") > 1).count() == 0
