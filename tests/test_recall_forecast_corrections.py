"""Recalls, demand forecasts and corrected pick lists. All rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.operators import replenishment as rp
from stockflow.operators.forecast import demand_forecast
from stockflow.operators.recall import recall_trace
from stockflow.plans import picking
from stockflow.sources.tables import Tables


def march(day: int) -> dt.date:
    return dt.date(2024, 3, day)


def postings(spark, rows):
    """Rows of (warehouse, day of March, kind, direction, quantity, receiving warehouse)."""
    fields = schemas.TABLES["movement"].fieldNames()
    named = [
        dict(movement_id=i, org_id=1, warehouse_id=w, item_id=7, move_date=march(day), kind=kind, direction=sign, qty=D(qty), peer_warehouse_id=peer)
        for i, (w, day, kind, sign, qty, peer) in enumerate(rows)
    ]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in named], schemas.TABLES["movement"])


def test_recall_follows_transfers_in_time(spark):
    movement = postings(spark, [
        (1, 1, "receipt", 1, 10, None),
        (2, 3, "transfer", -1, 1, 3), (1, 3, " Transfer", -1, 4, 2),  # of one day, in either order
        (3, 2, "transfer", -1, 1, 4),  # before the goods arrived
        (3, 9, "transfer", -1, 1, 1), (1, 8, "transfer", -1, 1, 3),  # back and forth: the first arrival counts
        (3, 5, "transfer", -1, 0, 5), (3, 5, "transfer", -1, 1, None),
        (2, 2, "issue", -1, 5, None), (2, 3, "issue", -1, 2, None), (2, 3, "transfer", 1, 4, 1),
    ])
    found = {r.warehouse_id: (r.reached_on, r.issued_qty, r.on_hand) for r in recall_trace(movement.union(movement), march(1)).collect()}
    assert found == {1: (march(1), 0, 5), 2: (march(3), 2, -4), 3: (march(3), 0, -3)}
    assert recall_trace(movement, march(2)).count() == 0


def test_forecast_beats_the_five_day_mean_and_ignores_later_postings(spark, sf001):
    movement, as_of = Tables(spark, sf001).movement, dt.date(2024, 4, 20)
    forecast = demand_forecast(movement, "2024-01-01", as_of).cache()
    known = demand_forecast(movement.filter(F.col("move_date") <= F.lit(as_of)), "2024-01-01", as_of)
    assert forecast.exceptAll(known).isEmpty() and forecast.filter("predicted_qty is null or predicted_qty < 0").isEmpty()
    later = rp.daily_outbound(movement, as_of + dt.timedelta(10)).withColumnRenamed("day", "forecast_date")
    rates = rp.demand_rates(rp.movement_history(movement, as_of)).select(*rp.PLAN_KEY, "base_5d")
    both = forecast.join(later, [*rp.PLAN_KEY, "forecast_date"], "left").join(rates, rp.PLAN_KEY)
    actual = F.coalesce("out_qty", F.lit(0)).cast("double")
    ours, mean = both.agg(F.sum((F.col("predicted_qty") - actual) ** 2), F.sum((F.col("base_5d").cast("double") - actual) ** 2)).first()
    assert ours < 0.9 * mean


def test_corrections_replace_only_the_documents_of_changed_routes(spark, sf0001, tmp_path):
    tables, target = Tables(spark, sf0001), str(tmp_path / "documents")
    corrections = picking.pick_list_corrections_job(spark, sf0001, target).collect()
    changed = {(r.org_id, r.delivery_date, r.route_no) for r in corrections}
    assert changed

    lines = picking.pk.corrected_pick_lines(tables.shop_order, tables.shop_order_change, tables.route_header, tables.route_stop).collect()
    expected = {}
    for r in lines:
        doc = (r.org_id, r.delivery_date, r.route_no)
        qty = r.corrected_qty if doc in changed else r.published_qty
        if qty:
            expected.setdefault(doc, set()).add((r.item_id, r.unit_id, qty))

    def stored():
        found = {}
        for r in picking.stored_route_documents(spark, target, tables.material).collect():
            sides = [(r[f"{s}_item_id"], r[f"{s}_unit_id"], r[f"{s}_qty"]) for s in ("left", "right")]
            found.setdefault((r.org_id, r.delivery_date, r.route_no), set()).update(s for s in sides if s[0] is not None)
        return found

    assert stored() == expected
    picking.pick_list_corrections_job(spark, sf0001, target)
    assert stored() == expected
