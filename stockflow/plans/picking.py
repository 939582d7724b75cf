"""Pick-list jobs: routed demand, pick totals and published pick documents.

A pick document is one organisation's lines for one delivery date and one
vehicle route (or one picking batch, or all batches together). All documents
of a date are built by one aggregation keyed by the document, one numbering
window partitioned by the document and one fold, and written in one
partitioned write, however many routes there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.columns import as_date, date_lit
from stockflow.operators import layout
from stockflow.operators import picking as pk
from stockflow.session import run_dir, shared_dir
from stockflow.sources.keyed import read_keyed, read_state, upsert
from stockflow.sources.store import read_snapshot, snapshot_schema, write_snapshot
from stockflow.sources.tables import Tables

DELIVERY_DATE = "2024-04-15"
LINE_FIELDS = ["item_id", "unit_id", "qty"]
ROUTE_DOC = ["org_id", "delivery_date", "route_no"]
BATCH_DOC = ["org_id", "delivery_date", "batch_label"]


def routed(tables: Tables, delivery_date=None, org_id=None) -> DataFrame:
    return pk.route_demand(tables.shop_order, tables.route_header, tables.route_stop,
                           pk.demand_filter(delivery_date, org_id))


def _numbered(lines: DataFrame, doc_keys: list[str], material: DataFrame) -> DataFrame:
    """Document lines numbered by (item_seq nulls last, item_id, unit_id)."""
    seqs = material.select("item_id", "item_seq")
    with_seq = lines.join(seqs, "item_id", "left")
    order = [F.col("item_seq").asc_nulls_last(), F.col("item_id"), F.col("unit_id")]
    return layout.number_lines(with_seq, doc_keys, order).drop("item_seq")


def route_document_lines(tables: Tables, delivery_date=DELIVERY_DATE, org_id=None) -> DataFrame:
    """Numbered lines of every route pick document of a date."""
    totals = pk.route_pick_totals(routed(tables, delivery_date, org_id)).drop("lines")
    return _numbered(totals, ROUTE_DOC, tables.material)


def batch_document_lines(tables: Tables, delivery_date=DELIVERY_DATE, org_id=None,
                         total_label: str = pk.TOTAL_LABEL) -> DataFrame:
    """Numbered lines of every batch pick document of a date, the total document included."""
    totals = pk.labelled_batch_totals(pk.batch_pick_totals(routed(tables, delivery_date, org_id)), total_label)
    lines = totals.select(*BATCH_DOC, "item_id", "unit_id", "qty")
    return _numbered(lines, BATCH_DOC, tables.material)


def fold_documents(lines: DataFrame, doc_keys: list[str]) -> DataFrame:
    sheet = layout.two_up_layout(lines, doc_keys, LINE_FIELDS)
    rest = [c for c in sheet.columns if c not in doc_keys and c != "row_no"]
    return sheet.select(*doc_keys, F.lit(pk.DOC_VERSION).alias("version"), F.col("row_no").cast("int"), *rest)


def validation_failures(lines: DataFrame, doc_type: str, doc_key: str, material: DataFrame) -> DataFrame:
    """Every reason a document cannot be published, one row per failed check.

    Document checks (organisation, date) give rows without a line number;
    each line is checked for a known item and a known unit. All checks run in
    one pass over the lines: two lookups against the small item master flag
    each line, its problems are exploded into rows, and only those rows, not
    the lines, are shuffled to drop the copies of document-level problems.
    """
    lines = lines.select(
        F.lit(doc_type).alias("doc_type"), "org_id", "delivery_date", F.col(doc_key).cast("string").alias("doc_key"),
        F.col("seq").alias("line_seq"), "item_id", "unit_id",
    )
    doc_keys = ["doc_type", "org_id", "delivery_date", "doc_key"]
    items = material.select("item_id").distinct().withColumn("_item_known", F.lit(True))
    units = material.select("unit_id").distinct().withColumn("_unit_known", F.lit(True))
    checked = lines.join(items, "item_id", "left").join(units, "unit_id", "left")

    def doc_problem(name: str, failed) -> F.Column:
        return F.when(failed, F.struct(
            F.lit(None).cast("int").alias("line_seq"), F.lit(None).cast("bigint").alias("item_id"),
            F.lit(None).cast("bigint").alias("unit_id"), F.lit(name).alias("problem"),
        ))

    def line_problem(name: str, failed) -> F.Column:
        return F.when(failed, F.struct("line_seq", "item_id", "unit_id", F.lit(name).alias("problem")))

    found = F.array(
        doc_problem("missing_org", F.col("org_id").isNull()),
        doc_problem("missing_date", F.col("delivery_date").isNull()),
        line_problem("unknown_item", F.col("_item_known").isNull()),
        line_problem("unknown_unit", F.col("_unit_known").isNull()),
    )
    problems = checked.select(*doc_keys, F.explode(F.filter(found, lambda x: x.isNotNull())).alias("f"))
    cols = [*doc_keys, "line_seq", "item_id", "unit_id", "problem"]
    return problems.select(*doc_keys, "f.*").select(*cols).distinct()


def publish_documents(spark: SparkSession, lines: DataFrame, doc_type: str, doc_keys: list[str], material: DataFrame,
                      target: str, delivery_date, org_id=None) -> DataFrame:
    """Write the approved documents of a date and return them.

    All documents are checked before anything is written. If any check fails,
    nothing is written and every failure is returned instead (the columns of
    ``validation_failures``). Documents
    are partitioned by delivery date, then organisation; a rerun replaces the
    whole date (or the one organisation's folder of it), so routes that no
    longer have demand vanish too.
    """
    shared_dir(spark)
    lines = lines.checkpoint(eager=True)  # read by the check and by the write
    failures = validation_failures(lines, doc_type, doc_keys[-1], material)
    if not failures.isEmpty():
        return failures
    docs = fold_documents(lines, doc_keys)
    scope = {"delivery_date": as_date(delivery_date)}
    if org_id is not None:
        scope["org_id"] = org_id
    out = docs.withColumn("doc_status", F.lit("C"))
    write_snapshot(out, target, scope, [] if org_id is not None else ["org_id"])
    schema = snapshot_schema(out, {"delivery_date": T.DateType(), "org_id": T.LongType()})
    stored = read_snapshot(spark, target, schema).filter(F.col("delivery_date") == date_lit(delivery_date))
    if org_id is not None:
        stored = stored.filter(F.col("org_id") == F.lit(org_id))
    return stored.select(*docs.columns)


def store_route_documents(spark: SparkSession, lines: DataFrame, scope: DataFrame, material: DataFrame, path: str) -> None:
    """Store the route documents of ``lines`` in place of those that ``scope`` names by ``ROUTE_DOC``.

    A document of ``scope`` without lines is withdrawn. All other stored
    documents stay as they are.
    """
    docs = fold_documents(_numbered(lines, ROUTE_DOC, material), ROUTE_DOC)
    # Keeps the named documents that have no lines, as rows without a number.
    changes = scope.select(*ROUTE_DOC).distinct().join(docs, ROUTE_DOC, "left").select(*docs.columns)
    upsert(spark, path, ROUTE_DOC, changes, F.col("row_no").isNotNull())


def stored_route_documents(spark: SparkSession, path: str, material: DataFrame) -> DataFrame | None:
    """The route documents that ``store_route_documents`` keeps at ``path``, or None before the first are stored."""
    empty = spark.createDataFrame([], "org_id long, delivery_date date, route_no int, item_id long, unit_id long, qty decimal(28,4)")
    return read_keyed(spark, path, fold_documents(_numbered(empty, ROUTE_DOC, material), ROUTE_DOC).schema)


# ---------------------------------------------------------------- jobs


def route_list_job(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return pk.route_list(t.route_header, t.route_stop)


def batch_list_job(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return pk.batch_list(t.route_header, t.route_stop)


def approved_stops_job(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return pk.approved_stops(t.route_header, t.route_stop)


def route_demand_job(spark: SparkSession, source: str) -> DataFrame:
    return routed(Tables(spark, source))


def route_pick_totals_job(spark: SparkSession, source: str) -> DataFrame:
    return pk.route_pick_totals(routed(Tables(spark, source)))


def batch_pick_totals_job(spark: SparkSession, source: str) -> DataFrame:
    return pk.batch_pick_totals(routed(Tables(spark, source)))


def route_load_summary_job(spark: SparkSession, source: str) -> DataFrame:
    """Shops, demand lines, pick lines and quantity per unit of every route and delivery date."""
    return pk.route_load_summary(routed(Tables(spark, source)))


def pick_stock_check_job(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return pk.pick_stock_check(routed(t), t.material, t.movement)


def pick_list_corrections_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Correct the published route documents after late order changes; return the pick lines that changed.

    Without documents at ``target`` yet, those known when each delivery date
    began are published there first. Then only the documents of routes with a
    change are built anew and replaced.
    """
    t = Tables(spark, source)
    target = target or run_dir(spark, "pick_list_corrections")
    shared_dir(spark)
    lines = pk.corrected_pick_lines(t.shop_order, t.shop_order_change, t.route_header, t.route_stop).checkpoint(eager=True)

    def listed(qty: str) -> DataFrame:
        return lines.filter(F.col(qty) > 0).select(*ROUTE_DOC, "item_id", "unit_id", F.col(qty).alias("qty"))

    if read_state(spark, target) is None:
        published = listed("published_qty")
        store_route_documents(spark, published, published, t.material, target)
    corrections = pk.pick_list_corrections(lines)
    changed = corrections.select(*ROUTE_DOC).distinct()
    store_route_documents(spark, listed("corrected_qty").join(changed, ROUTE_DOC, "left_semi"), changed, t.material, target)
    return corrections


def delivery_scope_job(spark: SparkSession, source: str, delivery_date=DELIVERY_DATE, org_id=None, route_no=None,
                       batch_no=None) -> DataFrame:
    scoped = pk.delivery_scope(routed(Tables(spark, source), delivery_date, org_id), delivery_date, org_id,
                               route_no, batch_no)
    return scoped.drop("stop_id", "stop_seq")


def batch_label_job(spark: SparkSession, source: str, delivery_date=DELIVERY_DATE,
                    total_label: str = pk.TOTAL_LABEL) -> DataFrame:
    totals = pk.labelled_batch_totals(pk.batch_pick_totals(routed(Tables(spark, source), delivery_date)), total_label)
    return totals.select("org_id", "batch_label", "item_id", "unit_id", "qty")


def two_up_layout_job(spark: SparkSession, source: str, delivery_date=DELIVERY_DATE) -> DataFrame:
    lines = route_document_lines(Tables(spark, source), delivery_date).drop("delivery_date")
    sheet = layout.two_up_layout(lines, ["org_id", "route_no"], LINE_FIELDS, with_notes=True)
    return sheet.withColumn("row_no", F.col("row_no").cast("int"))


def pick_document_validation_job(spark: SparkSession, source: str, delivery_date=DELIVERY_DATE) -> DataFrame:
    t = Tables(spark, source)
    routes = validation_failures(route_document_lines(t, delivery_date), "route", "route_no", t.material)
    return routes.unionByName(validation_failures(batch_document_lines(t, delivery_date), "batch", "batch_label", t.material))


def route_pick_documents_job(spark: SparkSession, source: str, target: str | None = None,
                             delivery_date=DELIVERY_DATE, org_id=None) -> DataFrame:
    """Validate and publish every route pick document of a date; return the stored documents or all failures."""
    t = Tables(spark, source)
    return publish_documents(spark, route_document_lines(t, delivery_date, org_id), "route", ROUTE_DOC, t.material,
                             target or run_dir(spark, "route_pick_documents"), delivery_date, org_id)


def batch_pick_documents_job(spark: SparkSession, source: str, target: str | None = None,
                             delivery_date=DELIVERY_DATE, org_id=None, total_label: str = pk.TOTAL_LABEL) -> DataFrame:
    """Validate and publish every batch pick document of a date, the total included; or return all failures."""
    t = Tables(spark, source)
    return publish_documents(spark, batch_document_lines(t, delivery_date, org_id, total_label), "batch", BATCH_DOC, t.material,
                             target or run_dir(spark, "batch_pick_documents"), delivery_date, org_id)
