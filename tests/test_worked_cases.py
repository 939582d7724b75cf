"""Hand-computed cases for the plan recalculation and the small operators.

All input rows here are made up for the tests; expected values follow from
the plan rules (ten-day history, sixteen-day projection, peak threshold).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.operators import delivery as dv
from stockflow.operators import layout, ledger, masterdata, picking
from stockflow.operators import replenishment as rp
from stockflow.sources.tables import active_warehouses
from stockflow import schemas

Q = T.DecimalType(28, 4)
INPUT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("org_id", "warehouse_id", "item_id")]
    + [T.StructField(c, Q) for c in rp.OUT]
    + [T.StructField("on_hand", Q)]
    + [T.StructField(c, Q) for c in rp.INBOUND]
    + [T.StructField("uplift_pct", T.DecimalType(7, 2)), T.StructField("lead_days", T.DecimalType(6, 2)),
       T.StructField("min_order_qty", T.DecimalType(18, 4))]
)
AS_OF = dt.date(2024, 2, 14)


def _row(out=None, on_hand=100, inbound=None, uplift=0, lead="3", minimum=50):
    out = out or [10] * 10
    inbound = inbound or {}
    return (1, 1, 1, *[D(str(v)) for v in out], D(str(on_hand)),
            *[D(str(inbound.get(i, 0))) for i in range(1, 17)], D(str(uplift)), D(lead), D(str(minimum)))


def d(month, day):
    return dt.date(2024, month, day)


# case: (row, today, horizon, rate, balance_16, stockout, safety, cover, reorder, order_date, qty, arrival,
#        urgent, short days)
CASES = {
    "R1": (_row(), None, 15, "10", "-50", d(2, 24), "30", "10", d(2, 21), d(2, 21), "50", d(2, 24), False,
           range(11, 17)),
    "R2": (_row(out=range(1, 11), on_hand=50, uplift=50, lead="2", minimum=0), None, 15, "10.5", "-107.5",
           d(2, 18), "21", "4.761905", d(2, 16), d(2, 16), "21", d(2, 18), False, range(5, 17)),
    "R3": (_row(on_hand=25, inbound={4: 200}, lead="5", minimum=0), None, 15, "10", "75", d(2, 16), "50", "2.5",
           d(2, 11), d(2, 14), "50", d(2, 19), True, [3]),
    "R4": (_row(out=[0] * 10, on_hand=0), None, 15, "0", "0", None, "0", "0", None, None, "0", None, False, []),
    "R5": (_row(lead="0", minimum=0), None, 15, "10", "-50", d(2, 24), "10", "10", d(2, 24), d(2, 24), "10",
           d(2, 24), False, range(11, 17)),
    "R6": (_row(), None, 9, "10", "-50", d(2, 24), "30", "10", d(2, 21), None, "0", None, False, range(11, 17)),
    "R7": (_row(), None, 10, "10", "-50", d(2, 24), "30", "10", d(2, 21), d(2, 21), "50", d(2, 24), False,
           range(11, 17)),
    "R8": (_row(on_hand=5, inbound={2: 500}, minimum=0), None, 15, "10", "355", None, "30", "0.5", None, None, "0",
           None, False, []),
    "R9": (_row(lead="2.5", minimum=0), None, 15, "10", "-50", d(2, 24), "25", "10", d(2, 22), d(2, 22), "25",
           d(2, 24), False, range(11, 17)),
    "R10": (_row(on_hand=-20, minimum=0), None, 15, "10", "-170", d(2, 15), "30", "-2", d(2, 12), d(2, 14), "30",
            d(2, 17), True, range(1, 17)),
    "R11": (_row(), d(3, 5), 15, "10", "-50", d(2, 24), "30", "10", d(2, 21), d(3, 5), "50", d(3, 8), True,
            range(11, 17)),
    "R12": (_row(inbound={1: 30}), None, 15, "10", "-20", d(2, 27), "30", "10", d(2, 24), d(2, 24), "50", d(2, 27),
            False, range(14, 17)),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_recalculation_case(spark, case):
    (row, today, horizon, rate, bal16, stockout, safety, cover, reorder, order_date, qty, arrival, urgent,
     short) = CASES[case]
    today = today or AS_OF
    inputs = spark.createDataFrame([row], INPUT_SCHEMA)
    plan = rp.calculate_plan(inputs, AS_OF, today, horizon)
    r = plan.first()
    assert r["rate_5d"] == D(rate)
    assert r["balance_16"] == D(bal16)
    assert r["stockout_date"] == stockout
    assert r["safety_stock"] == D(safety)
    assert r["days_of_cover"] == D(cover)
    assert r["reorder_date"] == reorder
    assert r["order_date"] == order_date
    assert r["purchase_flag"] == (order_date is not None)
    assert r["order_qty"] == D(qty)
    assert r["arrival_date"] == arrival
    assert (rp.urgent_orders(plan, today).count() == 1) == urgent
    days = sorted(x["day_no"] for x in rp.shortage_days(plan).collect())
    assert days == list(short)


def test_recalculation_is_idempotent(spark):
    inputs = spark.createDataFrame([CASES[c][0] for c in ("R1", "R2", "R3")], INPUT_SCHEMA)
    once = rp.calculate_plan(inputs, AS_OF).select(*rp.PLAN_COLUMNS)
    again = rp.calculate_plan(rp.calculate_plan(inputs, AS_OF).select(*INPUT_SCHEMA.names), AS_OF)
    assert sorted(once.collect()) == sorted(again.select(*rp.PLAN_COLUMNS).collect())


def test_more_stock_never_brings_the_stockout_forward(spark):
    rows = [_row(on_hand=h) for h in (-50, 0, 30, 60, 100, 150, 200)]
    rows = [(1, 1, i, *r[3:]) for i, r in enumerate(rows)]
    plan = rp.calculate_plan(spark.createDataFrame(rows, INPUT_SCHEMA), AS_OF).orderBy("item_id").collect()
    far = dt.date(9999, 1, 1)
    dates = [r["stockout_date"] or far for r in plan]
    assert dates == sorted(dates)


def test_active_warehouses_needs_exact_statuses(spark):
    rows = [(1, 1, "A", 1, "C", "A", 1, None, None, None), (2, 2, "B", 1, "C", "B", 1, None, None, None),
            (3, 3, "C", 1, "A", "A", 1, None, None, None), (4, 4, "D", 1, None, "A", 1, None, None, None)]
    wh = spark.createDataFrame(rows, schemas.TABLES["warehouse"])
    assert [r["warehouse_id"] for r in active_warehouses(wh).collect()] == [1]


def _slots(spark, rows):
    schema = schemas.TABLES["item_slot"]
    return spark.createDataFrame([(i, doc, 1, a, b, c) for i, (doc, a, b, c) in enumerate(rows)], schema)


def test_duplicate_severity(spark):
    keys = [(1, 1, 1), (2, 2, 2), (2, 3, 3), (4, 4, 4), (5, 4, 4), (6, 4, 6)]
    out = masterdata.duplicate_severity(_slots(spark, [(1, *k) for k in keys])).orderBy("slot_id")
    assert [r["severity"] for r in out.collect()] == ["ok", "warning", "warning", "error", "error", "error"]
    other = masterdata.duplicate_severity(_slots(spark, [(1, 1, 1, 1), (2, 1, 1, 1)]))
    assert [r["severity"] for r in other.collect()] == ["ok", "ok"]


def test_null_and_zero_are_different_key_values(spark):
    out = masterdata.duplicate_severity(_slots(spark, [(1, None, 0, 1), (1, None, None, 2), (1, 0, 5, 3)]))
    got = {r["slot_id"]: (r["line_no_count"], r["warehouse_seq_count"], r["severity"]) for r in out.collect()}
    assert got == {0: (2, 1, "warning"), 1: (2, 1, "warning"), 2: (1, 1, "ok")}


def _routes(spark, approved, unapproved):
    headers = [(i, f"B{i}", 1, "C", None) for i in range(len(approved))]
    headers += [(100 + i, f"U{i}", 1, "A", None) for i in range(len(unapproved))]
    stops = [(i, i, r, b, 10 + i, "shop", 1) for i, (r, b) in enumerate(approved)]
    stops += [(100 + i, 100 + i, r, b, 200 + i, "shop", 1) for i, (r, b) in enumerate(unapproved)]
    return (spark.createDataFrame(headers, schemas.TABLES["route_header"]),
            spark.createDataFrame(stops, schemas.TABLES["route_stop"]))


def test_route_and_batch_lists(spark):
    header, stop = _routes(spark, [(1, 1), (1, 2), (2, 2)], [(3, 3)])
    assert sorted(r[0] for r in picking.route_list(header, stop).collect()) == [1, 2]
    assert sorted(r[0] for r in picking.batch_list(header, stop).collect()) == ["", "1", "2"]
    empty_h, empty_s = _routes(spark, [], [(3, 3)])
    assert [r[0] for r in picking.batch_list(empty_h, empty_s).collect()] == [""]


def test_split_destination_heading(spark):
    df = spark.createDataFrame([("North-3",), ("Total",), ("A-B-7",), ("A-",)], "h string")
    lower, upper = dv.split_heading(F.col("h"))
    got = [(r[0], r[1]) for r in df.select(lower, upper).collect()]
    assert got == [("North", "3"), ("Total", None), ("A", "B"), ("A", "")]


def test_two_up_fold_and_unfold(spark):
    lines = spark.createDataFrame([(1, i, 100 + i) for i in range(1, 6)], "doc int, seq int, item_id int")
    sheet = layout.two_up_layout(lines, ["doc"], ["item_id"]).orderBy("row_no")
    assert [(r["left_seq"], r["right_seq"]) for r in sheet.collect()] == [(1, 4), (2, 5), (3, None)]
    back = layout.unfold_two_up(sheet, ["doc"], ["item_id"]).orderBy("seq")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in lines.orderBy("seq").collect()]


def test_batch_totals_and_total_row(spark):
    routed = spark.createDataFrame(
        [(1, dt.date(2024, 4, 1), 7, 9, D(2), 1), (1, dt.date(2024, 4, 1), 7, 9, D(3), 1),
         (1, dt.date(2024, 4, 1), 7, 9, D(4), 2), (1, dt.date(2024, 4, 1), 7, 9, D(5), None)],
        "org_id long, delivery_date date, item_id long, unit_id long, qty decimal(18,4), batch_no int",
    )
    got = {(r["batch_no"], r["is_total"]): r["qty"] for r in picking.batch_pick_totals(routed).collect()}
    assert got == {(1, False): D(5), (2, False): D(4), (None, True): D(14)}


def test_renumber_rows_across_organisations(spark):
    report = spark.createDataFrame([(10, 1), (10, 2), (2, 1), (2, 3)], "org_id long, row_no long")
    out = layout.renumber_rows(report, old="row_no", name="new_no").orderBy("new_no")
    assert [(r["org_id"], r["row_no"], r["new_no"]) for r in out.collect()] == [
        (2, 1, 1), (2, 3, 2), (10, 1, 3), (10, 2, 4)]


def test_roll_forward_with_prices(spark):
    rows = [(1, 1, 1, 1, dt.date(2024, 1, 10), "receipt", 1, D(10), D(100)),
            (2, 1, 1, 1, dt.date(2024, 2, 3), "receipt", 1, D(5), D(80)),
            (3, 1, 1, 1, dt.date(2024, 2, 9), "issue", -1, D(3), D(36))]
    mv = spark.createDataFrame(rows, "movement_id long, org_id long, warehouse_id long, item_id long, "
                                     "move_date date, kind string, direction int, qty decimal(18,4), "
                                     "amount decimal(18,2)")
    r = ledger.unit_prices(ledger.stock_summary(mv, "2024-02-01", "2024-02-29")).first()
    assert (r["opening_qty"], r["opening_amount"], r["opening_price"]) == (D(10), D(100), D(10))
    assert (r["received_qty"], r["received_amount"], r["received_price"]) == (D(5), D(80), D(16))
    assert (r["issued_qty"], r["issued_amount"], r["issued_price"]) == (D(3), D(36), D(12))
    assert (r["closing_qty"], r["closing_amount"], r["closing_price"]) == (D(12), D(144), D(12))


def test_route_load_counts_shops_lines_and_units_apart(spark):
    day = dt.date(2024, 4, 1)
    routed = spark.createDataFrame(
        [(1, day, 7, 100, 9, 1, D(2)), (1, day, 7, 100, 9, 1, D(3)), (1, day, 7, 101, 9, 2, D(4)),
         (1, day, 7, 101, 8, None, D(1)), (1, day, None, 102, 9, 1, D(6))],
        "org_id long, delivery_date date, route_no int, shop_id long, item_id long, unit_id long, "
        "qty decimal(18,4)",
    )
    got = {r["route_no"]: r for r in picking.route_load_summary(routed).collect()}
    r7 = got[7]
    assert (r7["shops"], r7["order_lines"], r7["pick_lines"]) == (2, 4, 3)
    assert (r7["units"], r7["unit_qty"]) == ([None, 1, 2], [D(1), D(5), D(4)])
    # A line without a route keeps its own load row instead of vanishing in the join.
    assert (got[None]["shops"], got[None]["order_lines"]) == (1, 1)


def test_monthly_cost_roll_forward_carries_closing_into_opening(spark):
    mv = spark.createDataFrame(
        [(1, 1, 1, 1, dt.date(2023, 12, 5), 1), (2, 1, 1, 1, dt.date(2024, 2, 3), 1),
         (3, 1, 1, 1, dt.date(2024, 2, 9), -1)],
        "movement_id long, org_id long, warehouse_id long, item_id long, move_date date, direction int",
    )
    cost = spark.createDataFrame(
        [(1, "material", D(100)), (2, "material", D(50)), (2, "freight", D(7)), (3, "material", D(30)),
         (3, "material", D(30)), (9, "material", D(999))],
        "movement_id long, cost_item string, amount decimal(18,2)",
    )
    out = ledger.stock_summary_by_period_cost(mv, cost, "2024-01-01", "2024-03-31")
    got = {(r["cost_item"], r["month"].month): (r["opening_amount"], r["received_amount"], r["issued_amount"],
                                                 r["closing_amount"]) for r in out.collect()}
    assert got[("material", 1)] == (D(100), 0, 0, D(100))
    assert got[("material", 2)] == (D(100), D(50), D(30), D(120))
    assert got[("material", 3)] == (D(120), 0, 0, D(120))
    assert got[("freight", 1)] == (0, 0, 0, 0)
    assert got[("freight", 3)] == (D(7), 0, 0, D(7))


def test_plan_history_compares_each_run_with_the_previous_one(spark):
    snaps = spark.createDataFrame(
        [(1, 1, 1, d(4, 18), d(4, 25), True, d(4, 20), D(10), d(4, 22)),
         (1, 1, 1, d(4, 20), d(4, 23), True, d(4, 20), D(16), d(4, 22)),
         (1, 1, 2, d(4, 19), None, False, None, D(0), None)],
        "org_id long, warehouse_id long, item_id long, as_of date, stockout_date date, purchase_flag boolean, "
        "order_date date, order_qty decimal(35,11), arrival_date date",
    )
    got = {(r["item_id"], r["as_of"]): r for r in rp.plan_history(snaps).collect()}
    later = got[(1, d(4, 20))]
    assert (later["prev_as_of"], later["stockout_shift_days"], later["order_qty_change"]) == (d(4, 18), -2, D(6))
    assert got[(1, d(4, 18))]["prev_as_of"] is None
    assert got[(2, d(4, 19))]["prev_stockout_date"] is None


def _fifo_ages(postings, as_of):
    """Brute force: replay postings in date order through a FIFO queue of receipt layers."""
    layers = []
    for day, direction, qty in sorted(postings, key=lambda p: (p[0], -p[1])):
        if direction == 1:
            layers.append([day, qty])
            continue
        while qty > 0 and layers:
            take = min(qty, layers[0][1])
            layers[0][1] -= take
            qty -= take
            if layers[0][1] == 0:
                layers.pop(0)
    ages = {}
    for day, qty in layers:
        age = (as_of - day).days
        ages[age] = ages.get(age, 0) + qty
    return ages


def test_stock_aging_matches_a_fifo_replay(spark):
    as_of = dt.date(2024, 4, 30)
    postings = [(dt.date(2023, 9, 1), 1, 50), (dt.date(2024, 1, 10), 1, 40), (dt.date(2024, 2, 1), -1, 70),
                (dt.date(2024, 3, 20), 1, 25), (dt.date(2024, 4, 2), -1, 5), (dt.date(2024, 4, 28), 1, 8),
                (dt.date(2024, 4, 28), -1, 3), (dt.date(2024, 5, 3), 1, 99)]
    rows = [(i, 1, 1, 1, day, d, D(q)) for i, (day, d, q) in enumerate(postings)]
    mv = spark.createDataFrame(rows, "movement_id long, org_id long, warehouse_id long, item_id long, "
                                     "move_date date, direction int, qty decimal(18,4)")
    got = ledger.stock_aging(mv, as_of).first()
    ages = _fifo_ages([p for p in postings if p[0] <= as_of], as_of)
    for name, first, last in ledger.AGE_BUCKETS:
        want = sum(q for a, q in ages.items() if a >= first and (last is None or a <= last))
        assert got[name] == D(want), name
    assert got["on_hand"] == D(sum(ages.values())) and got["qty_unaged"] == 0


def test_stock_aging_reports_unexplained_stock_and_skips_empty_keys(spark):
    rows = [(1, 1, 1, 1, dt.date(2024, 4, 1), 1, D(10)), (2, 1, 1, 1, dt.date(2024, 4, 2), -1, D(-5)),
            (3, 1, 1, 2, dt.date(2024, 4, 1), 1, D(4)), (4, 1, 1, 2, dt.date(2024, 4, 3), -1, D(4))]
    mv = spark.createDataFrame(rows, "movement_id long, org_id long, warehouse_id long, item_id long, "
                                     "move_date date, direction int, qty decimal(18,4)")
    out = {r["item_id"]: r for r in ledger.stock_aging(mv, "2024-04-30").collect()}
    assert set(out) == {1}
    assert (out[1]["on_hand"], out[1]["qty_0_30"], out[1]["qty_unaged"]) == (D(15), D(10), D(5))


def test_stockout_outcome_labels(spark):
    plan = spark.createDataFrame(
        [(1, 1, 1, D(10), D(30), d(4, 23)),   # falls below 10 on 4/23: on time
         (1, 1, 2, D(10), D(30), d(4, 22)),   # predicted earlier than it happened
         (1, 1, 3, D(10), D(30), None),       # happened without a prediction
         (1, 1, 4, D(10), D(30), d(4, 22)),   # predicted, never happened
         (1, 1, 5, D(10), D(30), d(5, 2)),    # predicted after the observed days
         (1, 1, 6, D(10), D(30), None)],      # nothing either way
        "org_id long, warehouse_id long, item_id long, peak decimal(28,4), on_hand decimal(28,4), "
        "stockout_date date",
    )
    postings = [(1, 1, d(4, 23), 25), (2, 2, d(4, 24), 25), (3, 3, d(4, 22), 21), (4, 3, d(4, 22), 21),
                (5, 4, d(4, 25), 5), (6, 1, d(4, 20), 99)]
    mv = spark.createDataFrame(
        [(i, 1, 1, item, day, -1, D(q)) for i, item, day, q in postings],
        "movement_id long, org_id long, warehouse_id long, item_id long, move_date date, direction int, "
        "qty decimal(18,4)",
    )
    out = {r["item_id"]: (r["actual_stockout"], r["error_days"], r["outcome"])
           for r in rp.stockout_outcome(plan, mv, "2024-04-20", "2024-04-30").collect()}
    assert out == {1: (d(4, 23), 0, "on_time"), 2: (d(4, 24), -2, "early"), 3: (d(4, 22), None, "missed"),
                   4: (None, None, "false_alarm"), 5: (None, None, "unverified"), 6: (None, None, "no_stockout")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plan_from_a_stock_table_equals_the_full_ledger_plan(spark, data_root, folder):
    from stockflow.plans import replenishment as plans
    from stockflow.sources.tables import Tables

    tables = Tables(spark, f"{data_root}/{folder}")
    stock = rp.on_hand_snapshot(tables.movement, plans.AS_OF)
    full = plans.build_plan(tables).select(*rp.PLAN_COLUMNS)
    quick = plans.build_plan(tables, on_hand=stock).select(*rp.PLAN_COLUMNS)
    assert full.count() > 0
    assert full.exceptAll(quick).count() == 0 and quick.exceptAll(full).count() == 0


def test_stock_for_several_dates_in_one_pass_equals_each_snapshot(spark, odd):
    from stockflow.sources.tables import Tables

    movement = Tables(spark, odd).movement
    dates = ["2024-01-15", "2024-04-18", "2024-04-20"]
    together = rp.on_hand_by_date(movement, dates)
    for day in dates:
        one = rp.on_hand_snapshot(movement, day).select(*rp.PLAN_KEY, "on_hand")
        picked = together.filter(F.col("as_of") == F.lit(day).cast("date")).select(*rp.PLAN_KEY, "on_hand")
        assert one.count() > 0
        assert one.exceptAll(picked).count() == 0 and picked.exceptAll(one).count() == 0, day


def test_sparse_ids_of_one_organisation_are_numbered_by_many_tasks(spark):
    """Made-up rows: ids near the largest long, and one organisation with nearly all of them."""
    ids = [(1, (i * 7919) % 2000 * 4_000_000_000_000_000 + i % 3) for i in range(2000)] + [(2, -5), (3, 1), (3, 0)]
    rows = spark.createDataFrame(ids, "org_id long, id long").repartition(5)
    numbered = layout.number_by_range(rows, ["id"], "n", ["org_id"])
    expected = {}
    for org in (1, 2, 3):
        expected |= {(org, i): n for n, i in enumerate(sorted(i for o, i in ids if o == org), 1)}
    assert {(r.org_id, r.id): r.n for r in numbered.collect()} == expected
    again = layout.renumber_rows(numbered.withColumnRenamed("n", "row_no"), "org_id", "row_no").collect()
    assert [(r.org_id, r.id) for r in sorted(again, key=lambda r: r.row_no)] == sorted(ids)
