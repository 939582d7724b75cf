"""Stock ledger jobs: summaries, monthly roll-forwards, subtotals and the consolidated report.

The consolidated report covers every chosen organisation in one scan grouped
by organisation, rather than one report per organisation appended together;
``union_org_reports_job`` serves users who already hold separate reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.columns import as_date, date_lit
from stockflow.operators import layout
from stockflow.operators import ledger as lg
from stockflow.operators import stock_history as sh
from stockflow.operators.clean import PLAN_KEY
from stockflow.operators.recall import recall_trace
from stockflow.plans.ingest import insert_new
from stockflow.session import run_dir, shared_dir
from stockflow.sources.keyed import read_state, write_state
from stockflow.sources.store import read_snapshot, replace_partitions, snapshot_schema, write_snapshot
from stockflow.sources.tables import Tables

START, END = "2024-04-01", "2024-04-30"
YEAR_START = "2024-01-01"
# Item code range and options of the default ledger scope.
ITEM_FROM, ITEM_TO = "1.01", "3.06.99999"
LOCALE = "zh_CN"
PRICE_COLUMNS = [f"{p}_{m}" for p in lg.PARTS for m in ("qty", "amount", "price")]


def summary(tables: Tables, start=START, end=END, skip_internal=False, skip_adjustments=False) -> DataFrame:
    rows = lg.ledger_scope(tables.movement, end, skip_internal=skip_internal, skip_adjustments=skip_adjustments)
    return lg.stock_summary(rows, start, end)


def stock_summary_job(spark: SparkSession, source: str, start=START, end=END, skip_internal=False,
                      skip_adjustments=False) -> DataFrame:
    return summary(Tables(spark, source), start, end, skip_internal, skip_adjustments)


# Summary dimensions with the lot number added; postings without a lot share one row per key.
LOT_DIMS = [*lg.SUMMARY_KEY, "lot_no"]
LEDGER_COLUMNS = ["movement_id", "org_id", "warehouse_id", "item_id", "move_date", "kind", "direction", "qty", "amount"]


def stock_summary_by_lot_job(spark: SparkSession, source: str, start=START, end=END) -> DataFrame:
    """The stock summary per organisation, warehouse, item and lot number.

    Lots are tracked inside a warehouse, so the roll-forward of every lot is
    kept apart; the lot column only widens the grouping key, and the summary
    stays one partial aggregation per map task and one shuffle.
    """
    rows = lg.ledger_scope(Tables(spark, source).movement, end, columns=[*LEDGER_COLUMNS, "lot_no"])
    return lg.stock_summary(rows, start, end, LOT_DIMS)


def stock_summary_by_period_job(spark: SparkSession, source: str, start=YEAR_START, end=END) -> DataFrame:
    rows = lg.ledger_scope(Tables(spark, source).movement, end)
    return lg.stock_summary_by_period(rows, start, end)


def stock_subtotals_job(spark: SparkSession, source: str, start=START, end=END) -> DataFrame:
    out = lg.stock_subtotals(summary(Tables(spark, source), start, end))
    return out.select("level", "is_total", "org_id", "warehouse_id", "item_id", "opening_qty", "received_qty",
                      "issued_qty", "closing_qty", "closing_amount", "closing_price")


def stock_cost_breakdown_job(spark: SparkSession, source: str, start=START, end=END) -> DataFrame:
    t = Tables(spark, source)
    return lg.stock_cost_breakdown(t.movement, t.movement_cost, start, end)


def stock_summary_by_period_cost_job(spark: SparkSession, source: str, start=YEAR_START, end=END) -> DataFrame:
    """Monthly amount roll-forward per organisation, warehouse, item and cost item."""
    t = Tables(spark, source)
    return lg.stock_summary_by_period_cost(t.movement, t.movement_cost, start, end)


def stock_aging_job(spark: SparkSession, source: str, as_of=END) -> DataFrame:
    """Stock on hand per organisation, warehouse and item by age of receipt, first in first out."""
    return lg.stock_aging(lg.ledger_scope(Tables(spark, source).movement, as_of), as_of)


MONTH_ENDS = ("2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30")
COSTED_MONTHS = ("2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01")
POSTING_COLUMNS = ["movement_id", *PLAN_KEY, "move_date", "direction", "qty", "amount"]
# Columns of the stored stock history.
_KEY_DDL = "org_id long, warehouse_id long, item_id long"
DAYS = (
    f"{_KEY_DDL}, stock_date date, received_qty decimal(38,4), issued_qty decimal(38,4), received_amount decimal(38,2), "
    "issued_amount decimal(38,2), stock_month date"
)
OPENINGS = f"{_KEY_DDL}, opening_qty decimal(38,4), opening_amount decimal(38,2), stock_month date"


def stock_aging_value_job(spark: SparkSession, source: str, as_of=END) -> DataFrame:
    return sh.stock_aging_value(Tables(spark, source).movement, as_of)


def month_end_restatement_job(spark: SparkSession, source: str, month_ends=MONTH_ENDS) -> DataFrame:
    return sh.month_end_restatement(Tables(spark, source).movement, month_ends)


def month_end_costing_job(spark: SparkSession, source: str, months=COSTED_MONTHS) -> DataFrame:
    return sh.month_end_costing(Tables(spark, source).movement, months)


def read_stock_history(spark: SparkSession, target: str) -> sh.StockHistory:
    """The history that ``advance_stock_history`` keeps at ``target``."""
    months = [as_date(m) for m in (read_state(spark, target) or {"months": []})["months"]]
    if not months:
        return sh.StockHistory([], spark.createDataFrame([], DAYS), spark.createDataFrame([], OPENINGS))
    # The first month opens with nothing, so a single month has no table of openings.
    openings = spark.read.schema(OPENINGS).parquet(f"{target}/openings") if months[1:] else spark.createDataFrame([], OPENINGS)
    return sh.StockHistory(months, spark.read.schema(DAYS).parquet(f"{target}/days"), openings)


def advance_stock_history(spark: SparkSession, movement: DataFrame, target: str) -> sh.StockHistory:
    """Bring the stock history at ``target`` up to date with newly arrived postings.

    Postings are kept once each by day. The months that ``movement`` names are
    summed anew from them, and the openings of all later months follow, so a
    late posting rewrites its own month's days and one row per key and later
    month. Loading postings again, in parts or in another order gives the same
    history. Months in work are noted first: after an interrupted run the next
    one, whatever its postings, sums them too.
    """
    month = F.trunc("move_date", "month")
    state = read_state(spark, target) or {"months": [], "open": []}
    touched = {r[0] for r in movement.select(month).distinct().collect()} | {as_date(m) for m in state["open"]}
    if not touched:
        return read_stock_history(spark, target)
    write_state(spark, target, state | {"open": sorted(map(str, touched))})
    rows = movement.select(*POSTING_COLUMNS).dropDuplicates(["movement_id"])
    insert_new(spark, rows, f"{target}/postings", ["movement_id"], ["move_date"])
    postings = spark.read.schema(rows.schema).parquet(f"{target}/postings").filter(month.isin(list(touched)))
    days = sh.day_totals(postings).withColumn("stock_month", F.trunc("stock_date", "month"))
    replace_partitions(days, f"{target}/days", "stock_month")

    known = {as_date(m) for m in state["months"]}
    months = sorted(known | touched)
    # The last month before all changes whose opening is known and still right.
    base = max((m for m in known if m <= min(touched)), default=months[0])
    if later := [m for m in months if m > base]:
        openings = spark.createDataFrame([], OPENINGS)
        if base in known and base > min(known):
            openings = spark.read.schema(OPENINGS).parquet(f"{target}/openings").filter(F.col("stock_month") == date_lit(base))
        since = spark.read.schema(DAYS).parquet(f"{target}/days").filter(F.col("stock_month") >= date_lit(base))
        shared_dir(spark)
        # Written once: the table that is read here is the one to be replaced.
        new = sh.later_openings(openings, since, later).checkpoint(eager=True)
        replace_partitions(new, f"{target}/openings", "stock_month")
    write_state(spark, target, {"months": list(map(str, months)), "open": []})
    return read_stock_history(spark, target)


def dated_closing_stock_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Closing stock per organisation, warehouse and item for every day it moved."""
    movement = Tables(spark, source).movement
    return sh.closing_stock(advance_stock_history(spark, movement, target or run_dir(spark, "dated_closing_stock")))


def stored_stock_summary_job(spark: SparkSession, source: str, target: str | None = None, start=START, end=END) -> DataFrame:
    """The stock summary of a period from the stored history, which first takes in the postings of ``source``."""
    movement = Tables(spark, source).movement
    history = advance_stock_history(spark, movement, target or run_dir(spark, "stored_stock_summary"))
    return sh.summary_from_history(history, start, end)


def filtered_stock_report_job(spark: SparkSession, source: str, start=YEAR_START, end=END, org_ids=(), item_from=ITEM_FROM,
                              item_to=ITEM_TO, skip_internal=True, skip_adjustments=True, subtotal_by="group_code",
                              totals_only=False, hide_idle=False) -> DataFrame:
    """Monthly stock of chosen organisations and items, with subtotals per organisation, month and ``subtotal_by``.

    ``subtotal_by`` is ``group_code``, ``category_code`` or ``warehouse_code``.
    """
    t = Tables(spark, source)
    movement = lg.select_orgs(t.movement, org_ids) if org_ids else t.movement
    items = t.material.filter(F.col("item_code").between(item_from, item_to))
    months = lg.stock_summary_by_period(lg.ledger_scope(movement, end, items, skip_internal, skip_adjustments), start, end)
    if hide_idle:
        months = lg.hide_idle_rows(months)
    return _numbered_report(months, t, subtotal_by, totals_only, lg.SUMMARY_COLUMNS).select(
        "row_no", "level", "org_id", "month", subtotal_by, *[c for c in REPORT_KEY if c != subtotal_by], *lg.SUMMARY_COLUMNS,
        "closing_price",
    )


def filtered_cost_report(tables: Tables, start=YEAR_START, end=END, item_from=ITEM_FROM, item_to=ITEM_TO, skip_internal=True,
                         skip_adjustments=True, subtotal_by="group_code", totals_only=False) -> DataFrame:
    """The amounts of the filtered report split by cost component, subtotals included.

    Amounts that no cost row explains have a null ``cost_item``, so that the
    components add up to the filtered report.
    """
    items = tables.material.filter(F.col("item_code").between(item_from, item_to))
    scope = lg.ledger_scope(tables.movement, end, items, skip_internal, skip_adjustments)
    months = lg.summary_by_component(lg.cost_components(scope, tables.movement_cost), start, end)
    report = _numbered_report(months, tables, subtotal_by, totals_only, lg.COST_COLUMNS, ["cost_item"])
    return report.select("row_no", "level", "org_id", "month", subtotal_by, *[c for c in REPORT_KEY if c != subtotal_by], "cost_item",
                         *lg.COST_COLUMNS)


def stock_report_by_cost_job(spark: SparkSession, source: str) -> DataFrame:
    return filtered_cost_report(Tables(spark, source))


REPORT_KEY = ["warehouse_id", "warehouse_code", "item_id"]


def _numbered_report(months: DataFrame, tables: Tables, subtotal_by: str, totals_only: bool, measures: list[str],
                     split: list[str] = ()) -> DataFrame:
    """Monthly rows with flagged subtotals, numbered so that each subtotal follows its details."""
    shared_dir(months.sparkSession)
    coded = lg.attach_warehouse_code(months, tables.warehouse)
    if subtotal_by != "warehouse_code":
        coded = coded.join(tables.material.select("item_id", subtotal_by), "item_id", "left")
    rows = lg.with_subtotals(coded, ["org_id", "month", subtotal_by, *split], REPORT_KEY, measures, totals_only)
    # Written once: the numbering reads the rows twice.
    rows = rows.checkpoint(eager=True)
    order = ["org_id", "month", subtotal_by, F.col("level") == "subtotal", "warehouse_id", "item_id", *map(F.asc_nulls_last, split)]
    return layout.bucketed_numbering(rows, [], F.struct("org_id", "month", subtotal_by), order, "row_no")


def unit_prices_job(spark: SparkSession, source: str, start=START, end=END) -> DataFrame:
    out = lg.unit_prices(summary(Tables(spark, source), start, end))
    return out.select(*lg.SUMMARY_KEY, *[f"{p}_price" for p in lg.PARTS])


def hide_idle_rows_job(spark: SparkSession, source: str, start=START, end=END) -> DataFrame:
    out = lg.hide_idle_rows(summary(Tables(spark, source), start, end))
    return out.select(*lg.SUMMARY_KEY, "opening_qty", "received_qty", "received_amount", "issued_qty",
                      "issued_amount", "closing_qty")


def attach_warehouse_code_job(spark: SparkSession, source: str, start=START, end=END) -> DataFrame:
    t = Tables(spark, source)
    out = lg.attach_warehouse_code(summary(t, start, end), t.warehouse)
    return out.select("org_id", "warehouse_id", "warehouse_code", "item_id", "closing_qty", "closing_amount")


def summary_display_job(spark: SparkSession, source: str, start=START, end=END, locale=LOCALE) -> DataFrame:
    t = Tables(spark, source)
    out = lg.summary_display(summary(t, start, end), t.material, t.warehouse_name, locale)
    return out.select("org_id", "warehouse_id", "item_id", "warehouse_name", "item_code", "closing_qty",
                      "closing_amount")


def default_org(movement: DataFrame):
    """The smallest organisation id with postings (a one-row aggregate)."""
    return movement.agg(F.min("org_id")).first()[0]


def select_orgs_job(spark: SparkSession, source: str, org_ids=()) -> DataFrame:
    t = Tables(spark, source)
    org = None if org_ids else default_org(t.movement)
    rows = lg.ledger_scope(lg.select_orgs(t.movement, org_ids, org),
                           columns=["movement_id", "org_id", "warehouse_id", "item_id", "move_date", "direction", "qty"])
    return rows


def ledger_scope_job(spark: SparkSession, source: str, end=END, item_from=ITEM_FROM, item_to=ITEM_TO,
                     skip_internal=True, skip_adjustments=True) -> DataFrame:
    t = Tables(spark, source)
    items = t.material.filter(F.col("item_code").between(item_from, item_to))
    return lg.ledger_scope(t.movement, end, items, skip_internal, skip_adjustments)


def org_reports(tables: Tables, start=START, end=END) -> DataFrame:
    """Stand-in for separately produced reports: each organisation's summary numbered on its own.

    ``old_row`` numbers each organisation's rows by (warehouse_id, item_id).
    """
    return layout.number_by_range(summary(tables, start, end), ["warehouse_id", "item_id"], "old_row", ["org_id"])


def union_org_reports_job(spark: SparkSession, source: str, start=START, end=END, reports: dict | None = None) -> DataFrame:
    """Append the organisations' ``reports`` (organisation id to numbered report) and number all rows anew."""
    t = Tables(spark, source)
    reports = lg.union_org_reports(reports) if reports else org_reports(t, start, end)
    coded = lg.attach_warehouse_code(reports, t.warehouse)
    out = layout.renumber_rows(coded, "org_id", "old_row", "row_no")
    return out.select("row_no", "org_id", "old_row", "warehouse_id", "warehouse_code", "item_id", "closing_qty")


def renumber_rows_job(spark: SparkSession, source: str, start=START, end=END) -> DataFrame:
    t = Tables(spark, source)
    coded = lg.attach_warehouse_code(org_reports(t, start, end), t.warehouse)
    out = layout.renumber_rows(coded, "org_id", "old_row", "row_no")
    return out.select("row_no", "org_id", "warehouse_id", "item_id", "closing_qty")


def consolidated_stock_summary(tables: Tables, org_ids=(), start=START, end=END, hide_idle=True, item_range=None,
                               skip_internal=False, skip_adjustments=False) -> DataFrame:
    """Multi-organisation roll-forward with prices, warehouse codes and one numbering.

    ``item_range`` is a pair of item codes. ``filtered_stock_report_job`` offers
    monthly detail and subtotals.
    """
    items = tables.material.filter(F.col("item_code").between(*item_range)) if item_range else None
    movement = tables.movement
    if org_ids:
        movement = lg.select_orgs(movement, org_ids)
    rows = lg.stock_summary(lg.ledger_scope(movement, end, items, skip_internal, skip_adjustments), start, end)
    rows = lg.unit_prices(rows)
    if hide_idle:
        rows = lg.hide_idle_rows(rows)
    rows = lg.attach_warehouse_code(rows, tables.warehouse)
    order = [F.col("org_id"), F.col("warehouse_id"), F.col("item_id")]
    bucket = F.struct("org_id", "warehouse_id")
    numbered = layout.bucketed_numbering(rows, [], bucket, order, "row_no")
    return numbered.select("row_no", "org_id", "warehouse_id", "warehouse_code", "item_id", *PRICE_COLUMNS)


def consolidated_stock_summary_job(spark: SparkSession, source: str, target: str | None = None, org_ids=(),
                                   start=START, end=END, hide_idle=True, **options) -> DataFrame:
    """Store the consolidated report keyed by its period; a refresh replaces that period."""
    target = target or run_dir(spark, "consolidated_stock_summary")
    report = consolidated_stock_summary(Tables(spark, source), org_ids, start, end, hide_idle, **options)
    scope = {"start": as_date(start), "end": as_date(end)}
    write_snapshot(report, target, scope)
    stored = read_snapshot(spark, target, snapshot_schema(report, {"start": T.DateType(), "end": T.DateType()}))
    stored = stored.filter((F.col("start") == date_lit(start)) & (F.col("end") == date_lit(end)))
    return stored.select(*report.columns)


def recall_trace_job(spark: SparkSession, source: str, receipt_date="2024-03-01") -> DataFrame:
    """Where the goods received on one day can be by now."""
    return recall_trace(Tables(spark, source).movement, receipt_date)
