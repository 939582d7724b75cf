"""Replenishment jobs: build, persist and recalculate the purchase plan.

Each ``*_job`` function reads the raw tables of a source folder, runs one
query of the replenishment family and returns its result as a DataFrame.
Jobs that persist something write into a fresh folder under the cluster's
shared folder unless a target is given, and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.columns import as_date, date_lit
from stockflow.operators import layout
from stockflow.operators import replenishment as rp
from stockflow.operators.clean import PLAN_KEY, current_purchase_lines
from stockflow.operators.forecast import demand_forecast
from stockflow.session import run_dir, shared_dir
from stockflow.sources.keyed import merge_by_key, read_keyed, read_state, upsert, write_state
from stockflow.sources.store import path_exists, read_snapshot, scope_path, snapshot_schema, write_snapshot
from stockflow.sources.tables import Tables, table_path

AS_OF = "2024-04-20"
HORIZON = rp.DEFAULT_HORIZON
# Warehouse codes whose incoming transfers are left out of demand by default.
EXCLUDED_DEST_CODES = ("CK01.001", "CK02.002")
# Last posting day observed when a plan's predicted stockouts are checked.
OBSERVED_TO = "2024-04-30"
# Plan dates of the default plan history: three consecutive daily runs.
PLAN_DATES = ("2024-04-18", "2024-04-19", "2024-04-20")
# Uniform uplift percentages of the default sensitivity run.
UPLIFT_SCENARIOS = (-20, 0, 20, 50)


def build_inputs(tables: Tables, as_of=AS_OF, excluded_dest_codes=None, on_hand: DataFrame | None = None) -> DataFrame:
    """Plan inputs from the raw tables; ``on_hand`` (stock as of ``as_of``) spares the full-ledger sum."""
    return rp.plan_inputs(
        tables.movement,
        tables.purchase_line,
        tables.item_policy,
        as_of,
        tables.warehouse if excluded_dest_codes else None,
        excluded_dest_codes,
        on_hand,
    )


def build_plan(tables: Tables, as_of=AS_OF, today=None, horizon_days: int = HORIZON,
               on_hand: DataFrame | None = None) -> DataFrame:
    """The full wide plan (inputs and every derived column)."""
    return rp.calculate_plan(build_inputs(tables, as_of, on_hand=on_hand), as_of, today, horizon_days)


def publish_plan(spark: SparkSession, plan: DataFrame, target: str, as_of) -> DataFrame:
    """Store a plan snapshot partitioned by as_of, then org_id; a rerun replaces that date."""
    out = plan.select(*rp.PLAN_COLUMNS)
    write_snapshot(out, target, {"as_of": as_date(as_of)}, ["org_id"])
    stored = read_snapshot(spark, target, snapshot_schema(out, {"as_of": T.DateType(), "org_id": T.LongType()}))
    return stored.filter(F.col("as_of") == date_lit(as_of)).select(*rp.PLAN_COLUMNS)


def read_inputs(spark: SparkSession, target: str, as_of) -> DataFrame | None:
    """The plan inputs stored for ``as_of``, or None when no complete ones are there."""
    if not path_exists(spark, scope_path(target, {"as_of": as_date(as_of)}) + "/_SUCCESS"):
        return None
    schema = rp.input_schema()
    stored = read_snapshot(spark, target, T.StructType([*schema.fields, T.StructField("as_of", T.DateType())]))
    return stored.filter(F.col("as_of") == date_lit(as_of)).select(*schema.names)


def persist_inputs(spark: SparkSession, inputs: DataFrame, target: str, as_of) -> DataFrame:
    """Store plan inputs keyed by as_of so what-if runs can recalculate without the facts."""
    write_snapshot(inputs, target, {"as_of": as_date(as_of)}, ["org_id"])
    stored = read_snapshot(spark, target, snapshot_schema(inputs, {"as_of": T.DateType(), "org_id": T.LongType()}))
    return stored.filter(F.col("as_of") == date_lit(as_of)).select(*inputs.columns)


# ---------------------------------------------------------------- jobs


def replenishment_plan_job(spark: SparkSession, source: str, target: str | None = None, as_of=AS_OF,
                           today=None, horizon_days: int = HORIZON, on_hand: DataFrame | None = None) -> DataFrame:
    """Build the plan from movements and open purchases and store its snapshot.

    A daily run on a large ledger passes ``on_hand``, a table of stock as of
    ``as_of``, so that only the last ten days of postings are read instead of
    the whole history. ``stock_history.stock_on`` gives it from the stored
    stock history. The table that ``on_hand_stream`` keeps does not
    serve: it also counts postings dated after ``as_of``.
    """
    plan = build_plan(Tables(spark, source), as_of, today, horizon_days, on_hand)
    return publish_plan(spark, plan, target or run_dir(spark, "replenishment_plan"), as_of)


# When a row of each plan input reached its table.
ARRIVED = {"movement": "posted_at", "purchase_line": "revised_at", "item_policy": "updated_at"}


def changed_plan_keys(tables: Tables, since: dict[str, str], plan: DataFrame) -> DataFrame:
    """Plan keys with postings, purchase revisions or policy changes that arrived at or after the times ``since``.

    A revised purchase line also names the keys of its earlier revisions. A
    changed policy names the rows of ``plan`` with its item.
    """
    new = {
        name: tables[name].filter(F.col(column) >= F.lit(dt.datetime.fromisoformat(since[name]))) if since[name] else tables[name]
        for name, column in ARRIVED.items()
    }
    lines = tables.purchase_line.join(new["purchase_line"].select("line_id").distinct(), "line_id", "left_semi")
    items = plan.join(new["item_policy"].select("item_id"), "item_id", "left_semi")
    keys = [rows.select(*PLAN_KEY) for rows in (new["movement"], lines, items)]
    return keys[0].unionByName(keys[1]).unionByName(keys[2]).distinct()


def refresh_plan(spark: SparkSession, tables: Tables, target: str, as_of=AS_OF, today=None, horizon_days: int = HORIZON) -> DataFrame:
    """Bring the plan stored for a date up to date; the first run of a date builds it in full.

    Later runs compute only the keys of ``changed_plan_keys`` and rewrite only
    the parts of the stored plan that hold them. Changes are told by the times
    at which rows arrived, so deleted rows are not noticed. The times are
    noted last: an interrupted run is made up for by the next one.
    """
    path = scope_path(target, {"as_of": as_date(as_of), "today": as_date(today or as_of), "horizon_days": horizon_days})
    latest = {}
    for name, column in ARRIVED.items():
        time = tables[name].agg(F.max(column)).first()[0]
        latest[name] = time and time.isoformat()
    since = read_state(spark, f"{path}/arrived")
    if since is None:
        plan = build_plan(tables, as_of, today, horizon_days).select(*rp.PLAN_COLUMNS)
        upsert(spark, f"{path}/plan", PLAN_KEY, plan)
    else:
        schema = T.StructType.fromJson(since["schema"])
        shared_dir(spark)
        keys = changed_plan_keys(tables, since, read_keyed(spark, f"{path}/plan", schema)).checkpoint(eager=True)
        movement = tables.movement.join(keys, PLAN_KEY, "left_semi")
        inputs = rp.plan_inputs(movement, tables.purchase_line, tables.item_policy, as_of, None, None)
        new = rp.calculate_plan(inputs.join(keys, PLAN_KEY, "left_semi"), as_of, today, horizon_days).select(*rp.PLAN_COLUMNS)
        # Keys that have left the plan come without values, and so leave the table.
        plan = keys.join(new, PLAN_KEY, "left").select(*rp.PLAN_COLUMNS)
        upsert(spark, f"{path}/plan", PLAN_KEY, plan, F.col("on_hand").isNotNull())
    write_state(spark, f"{path}/arrived", latest | {"schema": json.loads(plan.schema.json())})
    return read_keyed(spark, f"{path}/plan", plan.schema)


def refreshed_plan_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The stored plan of the default date after taking in what has arrived in ``source``."""
    return refresh_plan(spark, Tables(spark, source), target or run_dir(spark, "refreshed_plan"))


def plan_snapshot_history_job(spark: SparkSession, source: str, target: str | None = None,
                              plan_dates=PLAN_DATES, horizon_days: int = HORIZON) -> DataFrame:
    """Store the plan of each date in ``plan_dates`` and compare consecutive stored plans per key.

    Stock on hand for every plan date comes from one pass over the ledger,
    checkpointed into the shared folder; each date's plan then reads only its
    ten history days of postings. The plans are stored in one snapshot table
    partitioned by plan date (a rerun of a date replaces only that date). The
    history reads the stored plans back, pruned to the chosen dates by
    partition, and shows how each key's stockout date and order suggestion
    moved from one run to the next.
    """
    tables = Tables(spark, source)
    target = target or run_dir(spark, "plan_snapshot_history")
    shared_dir(spark)
    stocks = rp.on_hand_by_date(tables.movement, plan_dates).checkpoint(eager=True)
    columns = None
    for as_of in plan_dates:
        stock = stocks.filter(F.col("as_of") == date_lit(as_of)).drop("as_of")
        plan = build_plan(tables, as_of, None, horizon_days, stock).select(*rp.PLAN_COLUMNS)
        write_snapshot(plan, target, {"as_of": as_date(as_of)}, ["org_id"])
        columns = plan
    stored = read_snapshot(spark, target, snapshot_schema(columns, {"as_of": T.DateType(), "org_id": T.LongType()}))
    dates = [as_date(d) for d in plan_dates]
    return rp.plan_history(stored.filter(F.col("as_of").isin(dates)))


def plan_accuracy_job(spark: SparkSession, source: str, as_of=AS_OF, observed_to=OBSERVED_TO,
                      horizon_days: int = HORIZON) -> DataFrame:
    """Check the plan of ``as_of`` against the postings that followed it, up to ``observed_to``."""
    tables = Tables(spark, source)
    plan = build_plan(tables, as_of, None, horizon_days)
    return rp.stockout_outcome(plan, tables.movement, as_of, observed_to)


def plan_inputs_job(spark: SparkSession, source: str, target: str | None = None, as_of=AS_OF) -> DataFrame:
    """Persist the plan inputs for later recalculation; return their totals."""
    inputs = build_inputs(Tables(spark, source), as_of)
    stored = persist_inputs(spark, inputs, target or run_dir(spark, "plan_inputs"), as_of)
    return rp.plan_input_summary(stored)


RECALC_COLUMNS = [
    *PLAN_KEY,
    *rp.POLICY,
    "rate_5d",
    "rate_10d",
    "stockout_date",
    "safety_stock",
    "days_of_cover",
    "reorder_date",
    "purchase_flag",
    "order_date",
    "order_qty",
    "arrival_date",
]


def recalculate_plan_job(spark: SparkSession, source: str, target: str | None = None, as_of=AS_OF,
                         today=None, horizon_days: int = HORIZON) -> DataFrame:
    """Recalculate the plan from persisted inputs after the planners' latest edits.

    Inputs stored under ``target`` for ``as_of`` are used again; the ledger is
    read only when there are none yet.
    """
    tables = Tables(spark, source)
    base = target or run_dir(spark, "recalculate_plan")
    inputs = read_inputs(spark, f"{base}/inputs", as_of)
    if inputs is None:
        inputs = persist_inputs(spark, build_inputs(tables, as_of), f"{base}/inputs", as_of)
    edits = rp.override_values(tables.plan_override)
    plan = rp.recalculate_plan(inputs, as_of, today, horizon_days, edits).select(*RECALC_COLUMNS)
    write_snapshot(plan, f"{base}/plan", {"as_of": as_date(as_of)}, ["org_id"])
    stored = read_snapshot(
        spark, f"{base}/plan", snapshot_schema(plan, {"as_of": T.DateType(), "org_id": T.LongType()})
    )
    return stored.filter(F.col("as_of") == date_lit(as_of)).select(*RECALC_COLUMNS)


def daily_outbound_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.daily_outbound(Tables(spark, source).movement, as_of)


def on_hand_snapshot_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.on_hand_snapshot(Tables(spark, source).movement, as_of)


def inbound_schedule_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.inbound_schedule(Tables(spark, source).purchase_line, as_of)


def next_deliveries_job(spark: SparkSession, source: str, as_of=AS_OF, k: int = 3) -> DataFrame:
    return rp.next_deliveries(Tables(spark, source).purchase_line, as_of, k)


def peak_outbound_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.peak_outbound(Tables(spark, source).movement, as_of)


def inventory_projection_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.inventory_projection(build_plan(Tables(spark, source), as_of), as_of)


def first_stockout_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    plan = build_plan(Tables(spark, source), as_of)
    return plan.select(*PLAN_KEY, "stockout_day_no", "stockout_date")


def demand_rates_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    plan = rp.demand_rates(build_inputs(Tables(spark, source), as_of))
    return plan.select(*PLAN_KEY, "base_5d", "base_10d")


def apply_uplift_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    plan = rp.apply_uplift(rp.demand_rates(build_inputs(Tables(spark, source), as_of)))
    return plan.select(*PLAN_KEY, "uplift_pct", "rate_5d", "rate_10d")


def safety_stock_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    plan = rp.safety_stock(rp.apply_uplift(rp.demand_rates(build_inputs(Tables(spark, source), as_of))))
    return plan.select(*PLAN_KEY, "lead_days", "safety_stock")


def days_of_cover_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    plan = rp.days_of_cover(rp.apply_uplift(rp.demand_rates(build_inputs(Tables(spark, source), as_of))))
    return plan.select(*PLAN_KEY, "on_hand", "rate_5d", "days_of_cover")


def reorder_date_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    plan = build_plan(Tables(spark, source), as_of)
    return plan.select(*PLAN_KEY, "lead", "stockout_date", "reorder_date")


def purchase_flag_job(spark: SparkSession, source: str, as_of=AS_OF, today=None,
                      horizon_days: int = HORIZON) -> DataFrame:
    plan = build_plan(Tables(spark, source), as_of, today, horizon_days)
    return plan.select(*PLAN_KEY, "stockout_date", "purchase_flag")


def order_suggestion_job(spark: SparkSession, source: str, as_of=AS_OF, today=None,
                         horizon_days: int = HORIZON) -> DataFrame:
    plan = build_plan(Tables(spark, source), as_of, today, horizon_days)
    return plan.select(*PLAN_KEY, "purchase_flag", "order_date", "order_qty", "arrival_date")


def shortage_days_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.shortage_days(build_plan(Tables(spark, source), as_of))


def urgent_orders_job(spark: SparkSession, source: str, as_of=AS_OF, today=None) -> DataFrame:
    today = as_of if today is None else today
    return rp.urgent_orders(build_plan(Tables(spark, source), as_of, today), today)


def uplift_sensitivity_job(spark: SparkSession, source: str, as_of=AS_OF, uplifts=UPLIFT_SCENARIOS) -> DataFrame:
    return rp.uplift_sensitivity(build_inputs(Tables(spark, source), as_of), as_of, uplifts)


def enrich_plan_master_data_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    tables = Tables(spark, source)
    plan = rp.enrich_plan(build_plan(tables, as_of), tables.material, tables.warehouse)
    return plan.select(
        *["org_id", "warehouse_id", "warehouse_code", "item_id", "item_code", "item_name"],
        *["unit_id", "unit_code", "unit_name", "order_qty"],
    )


def number_plan_lines_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Number each organisation's plan document 1..n by (warehouse_id, item_id).

    Plan rows are unique per key, so a bucket of one warehouse and a range of
    item ids holds at most ``BUCKET_ROWS`` rows, and the numbering of an
    organisation that holds most of the plan is still spread over many tasks.
    """
    plan = build_plan(Tables(spark, source), as_of).select(*PLAN_KEY)
    bucket = F.struct(F.col("warehouse_id"), F.floor(F.col("item_id") / layout.BUCKET_ROWS).alias("b"))
    numbered = layout.bucketed_numbering(plan, ["org_id"], bucket, ["warehouse_id", "item_id"], "line_no")
    return numbered.select("org_id", F.col("line_no").cast("int").alias("line_no"), "warehouse_id", "item_id")


def smallest_org(movement: DataFrame):
    """The smallest organisation id with postings (a one-row aggregate)."""
    return movement.agg(F.min("org_id")).first()[0]


def filtered_plan(tables: Tables, as_of=AS_OF, today=None, horizon_days: int = HORIZON, org_id=None,
                  excluded_dest_codes=None, **chosen) -> DataFrame:
    """The wide plan under the filters of ``chosen_rows``; without ``org_id``, of every organisation.

    Postings are filtered before they are summed. Purchase lines are filtered
    after their latest revision is known, since a revision may change the item.
    """
    def wanted(rows: DataFrame) -> DataFrame:
        rows = rows if org_id is None else rows.filter(F.col("org_id") == F.lit(org_id))
        return rp.chosen_rows(rows, tables.material, tables.warehouse, **chosen)

    inputs = rp.plan_inputs(wanted(tables.movement), tables.purchase_line, tables.item_policy, as_of, tables.warehouse,
                            excluded_dest_codes)
    return rp.calculate_plan(wanted(inputs), as_of, today, horizon_days)


def scoped_plan(tables: Tables, org_id, excluded_dest_codes=(), as_of=AS_OF, today=None, horizon_days: int = HORIZON,
                **chosen) -> DataFrame:
    """The plan of one organisation, which must be named, under the filters of ``chosen_rows``."""
    if org_id is None:
        raise ValueError("an organisation is required")
    plan = filtered_plan(tables, as_of, today, horizon_days, org_id, excluded_dest_codes, **chosen)
    return plan.select(*PLAN_KEY, "rate_5d", "stockout_date", "purchase_flag", "order_qty")


def scoped_plan_job(spark: SparkSession, source: str) -> DataFrame:
    """The plan of the organisation with the smallest id, without demand from the excluded destinations."""
    tables = Tables(spark, source)
    return scoped_plan(tables, smallest_org(tables.movement), EXCLUDED_DEST_CODES)


# Day on which the planners work on the default sheet, and how far ahead they order.
SHEET_TODAY, SHEET_HORIZON = "2024-04-22", 7


def store_sheet(spark: SparkSession, sheet: DataFrame, target: str, as_of, org_id=None) -> DataFrame:
    """Store a sheet by plan date and organisation, replacing the earlier one of its date or organisation."""
    scope = {"as_of": as_date(as_of)} | ({} if org_id is None else {"org_id": org_id})
    write_snapshot(sheet, target, scope, ["org_id"] if org_id is None else [])
    return read_sheet(spark, target, sheet.schema, as_of, org_id)


def read_sheet(spark: SparkSession, target: str, schema: T.StructType, as_of, org_id=None) -> DataFrame:
    fields = [f for f in schema.fields if f.name != "org_id"]
    parts = [T.StructField("as_of", T.DateType()), T.StructField("org_id", T.LongType())]
    stored = read_snapshot(spark, target, T.StructType(fields + parts)).filter(F.col("as_of") == date_lit(as_of))
    return (stored if org_id is None else stored.filter(F.col("org_id") == F.lit(org_id))).select(*schema.names)


def purchase_plan_sheet_job(spark: SparkSession, source: str, target: str | None = None, as_of=AS_OF, today=SHEET_TODAY,
                            horizon_days: int = SHEET_HORIZON, org_id=None, excluded_dest_codes=None, **chosen) -> DataFrame:
    """Store the planner's full sheet per organisation, one numbered line per warehouse and item."""
    tables = Tables(spark, source)
    target = target or run_dir(spark, "purchase_plan_sheet")
    plan = filtered_plan(tables, as_of, today, horizon_days, org_id, excluded_dest_codes, **chosen)
    deliveries = rp.next_deliveries(tables.purchase_line, as_of)
    shared_dir(spark)
    # Written once: the numbering reads the rows twice.
    rows = rp.plan_sheet(plan, deliveries, tables.material, tables.warehouse).checkpoint(eager=True)
    bucket = F.struct(F.col("warehouse_id"), F.floor(F.col("item_id") / layout.BUCKET_ROWS).alias("b"))
    sheet = layout.bucketed_numbering(rows, ["org_id"], bucket, ["warehouse_id", "item_id"], "line_no")
    sheet = sheet.withColumn("line_no", F.col("line_no").cast("int")).select(*rp.SHEET_COLUMNS)
    return store_sheet(spark, sheet, f"{target}/sheet", as_of, org_id)


def recalculate_sheet(spark: SparkSession, target: str, sheet: DataFrame, edits: DataFrame, as_of=AS_OF, today=SHEET_TODAY,
                      horizon_days: int = SHEET_HORIZON, org_id=None) -> DataFrame:
    """Apply planners' edits to a stored sheet and store the result beside it, without reading any fact table."""
    new = rp.recalculate_sheet(sheet, as_of, today, horizon_days, rp.override_values(edits))
    return store_sheet(spark, new, f"{target}/recalculated", as_of, org_id)


def recalculated_plan_sheet_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The stored sheet after the planners' hand edits; ``edited`` marks the lines that have any.

    The sheet is built and stored first if ``target`` has none yet. Later
    postings and purchase lines don't change it, and every run starts from it,
    so recalculating again changes nothing.
    """
    target = target or run_dir(spark, "recalculated_plan_sheet")
    if path_exists(spark, scope_path(f"{target}/sheet", {"as_of": as_date(AS_OF)}) + "/_SUCCESS"):
        sheet = read_sheet(spark, f"{target}/sheet", T.StructType.fromJson(read_state(spark, f"{target}/schema")), AS_OF)
    else:
        sheet = purchase_plan_sheet_job(spark, source, target)
        write_state(spark, f"{target}/schema", json.loads(sheet.schema.json()))
    edits = Tables(spark, source).plan_override
    new = recalculate_sheet(spark, target, sheet, edits)
    marked = edits.select(*PLAN_KEY, F.lit(True).alias("edited")).distinct()
    return new.join(marked, PLAN_KEY, "left").select(*new.columns, F.coalesce("edited", F.lit(False)).alias("edited"))


def hidden_stockouts_job(spark: SparkSession, source: str, as_of=AS_OF, today=None, horizon_days: int = HORIZON) -> DataFrame:
    """Plan rows that run short earlier than planned because stock under inspection or blocked was counted."""
    tables = Tables(spark, source)
    places = spark.read.schema("movement_id long, stock_status string").parquet(table_path(source, "movement_place"))
    unusable = rp.unusable_stock(tables.movement, places, as_of)
    return rp.hidden_stockouts(build_plan(tables, as_of, today, horizon_days), unusable, as_of, today, horizon_days)


def surplus_before_purchase_job(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.surplus_before_purchase(build_plan(Tables(spark, source), as_of))


def supplier_lead_time_job(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return rp.supplier_lead_time(t.receipt_link, t.movement, t.purchase_line, t.item_policy)


def plan_override_current_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merge the planners' edit log into the current override table keyed by plan row.

    Every edit seen is kept in a log (re-sent edits count once) and the current
    table, one row per plan row, is resolved from that log, so replaying edits changes
    nothing and the result never depends on arrival order.
    """
    target = target or run_dir(spark, "plan_override_current")
    edits = Tables(spark, source).plan_override
    log = merge_by_key(spark, f"{target}/log", PLAN_KEY, edits, lambda rows: rows.dropDuplicates(["override_id"]))
    current = rp.override_values(log.join(edits.select(*PLAN_KEY).distinct(), PLAN_KEY, "left_semi"))
    upsert(spark, f"{target}/current", PLAN_KEY, current)
    return read_keyed(spark, f"{target}/current", current.schema)


def purchase_line_current_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Upsert the purchase line change log into the current-state table keyed by line_id.

    Two keyed tables are merged: the current row of each line (stored and
    arriving rows resolved together, the highest revision wins, so a late
    lower revision never replaces a higher one) and the revisions seen, one
    row per (line_id, revision). Revisions are counted from the latter with a
    two-step aggregate, so a line with a great many revisions is counted by
    many tasks instead of being gathered into one row. Replaying the same log
    changes neither table.
    """
    target = target or run_dir(spark, "purchase_line_current")
    log = Tables(spark, source).purchase_line
    seen = merge_by_key(spark, f"{target}/revisions", ["line_id"], log.select("line_id", "revision").distinct(),
                        lambda rows: rows.distinct())
    counts = seen.groupBy("line_id").agg(F.count(F.lit(1)).alias("revisions"))
    updates = current_purchase_lines(log).select("line_id", "revision", *CURRENT_REST)
    current = merge_by_key(spark, f"{target}/current", ["line_id"], updates, current_purchase_lines)
    return current.join(counts, "line_id", "inner").select("line_id", "revision", "revisions", *CURRENT_REST)


CURRENT_REST = ["po_no", "org_id", "warehouse_id", "item_id", "due_date", "order_qty", "open_qty",
                "doc_status", "revised_at"]


def exclude_destinations_job(spark: SparkSession, source: str, codes=EXCLUDED_DEST_CODES) -> DataFrame:
    """Postings without the transfer documents whose receiving warehouse has a listed code."""
    tables = Tables(spark, source)
    return rp.exclude_destinations(tables.movement, tables.warehouse, codes)


def demand_forecast_job(spark: SparkSession, source: str, since="2024-01-01", as_of="2024-04-20") -> DataFrame:
    """Outbound to expect on each of the next ten days, per plan row."""
    return demand_forecast(Tables(spark, source).movement, since, as_of)
