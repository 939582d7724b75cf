"""Views and exports whose layout is not a plain table: screen and export matrices, sheets, registered views."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from stockflow.functions.columns import date_lit
from stockflow.operators import delivery as dv
from stockflow.plans import delivery, masterdata
from stockflow.sources.tables import Tables


def _matrix(spark, source):
    t = Tables(spark, source)
    route = delivery.first_route(t, delivery.DELIVERY_DATE)
    return delivery.matrix(t, delivery.DELIVERY_DATE, None, route)


def test_screen_view_hides_helpers_and_puts_total_last(spark, sf001):
    m = _matrix(spark, sf001)
    rows = m.orderBy(F.col("item_seq").asc_nulls_last(), "item_id", "unit_id").collect()
    view = delivery.matrix_screen_view(m)
    labels = list(rows[0]["destinations"])
    assert view.columns[:2] == [dv.NAME_LABEL, dv.UNIT_LABEL]
    assert view.columns[-1] == dv.TOTAL_LABEL
    heads = view.columns[2:-1]
    assert len(heads) == len(labels) and all("-" not in h for h in heads)
    shown = view.collect()
    assert len(shown) == len(rows)
    for src, out in zip(rows, shown):
        cells = list(out)[2:-1]
        assert cells == [src["cells"].get(label) for label in labels]
        assert sum((c for c in cells if c is not None), Decimal(0)) == out[-1]


def test_export_view_keeps_sequence_and_hyphenated_headings(spark, sf001):
    m = _matrix(spark, sf001)
    rows = m.orderBy(F.col("item_seq").asc_nulls_last(), "item_id", "unit_id").collect()
    view = delivery.matrix_export_view(m)
    labels = list(rows[0]["destinations"])
    assert view.columns == [dv.SEQ_LABEL, dv.NAME_LABEL, dv.UNIT_LABEL, *labels, dv.TOTAL_LABEL]
    shown = view.collect()
    assert [r[0] for r in shown] == [r["item_seq"] for r in rows]
    assert [list(r)[3:-1] for r in shown] == [[s["cells"].get(label) for label in labels] for s in rows]


def test_route_sheets_round_trip(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    m = delivery.matrix(t, delivery.DELIVERY_DATE, None)
    lines = dv.sheet_lines(m, date_lit(delivery.DELIVERY_DATE))
    expected = sorted(tuple(r) for r in lines.select("route_no", "line_no", "line").collect())
    back = delivery.export_route_sheets(spark, lines, str(tmp_path / "sheets"))
    assert sorted(tuple(r) for r in back.collect()) == expected
    routes = {r[0] for r in expected}
    assert delivery.export_index_job(spark, sf001).count() == len(routes)
    folders = {p.name for p in (tmp_path / "sheets").iterdir() if p.name.startswith("route_no=")}
    assert folders == {f"route_no={r}" for r in routes}
    # Every route sheet opens with its two captions and two heading rows.
    heads = back.filter(F.col("line_no") <= 4).groupBy("route_no").count()
    assert heads.filter(F.col("count") != 4).count() == 0


def test_large_sheets_are_read_back_by_several_tasks(spark, tmp_path):
    lines = spark.range(3000).selectExpr("int(id % 2) AS route_no", "int(id div 2) + 1 AS line_no", "concat('line ', id) AS line")
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        back = delivery.export_route_sheets(spark, lines, str(tmp_path / "sheets")).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)
    assert sorted(tuple(r)[:3] for r in back) == sorted(tuple(r) for r in lines.collect())
    assert len({r["task"] for r in back if r["route_no"] == 0}) > 1


def test_load_tables_registers_queryable_views(spark, sf001):
    report = {r["view_name"]: r["rows"] for r in masterdata.load_tables_job(spark, sf001).collect()}
    t = Tables(spark, sf001)
    for name in ("movement", "shop_order", "warehouse", "material"):
        assert report[name] == spark.read.parquet(f"{sf001}/{name}.parquet").count()
    assert report["active_warehouse"] == masterdata.active_warehouses_job(spark, sf001).count()
    org = t.movement.agg(F.min("org_id")).first()[0]
    bound = spark.sql("SELECT count(*) FROM movement WHERE org_id = :org", args={"org": org}).first()[0]
    assert bound == t.movement.filter(F.col("org_id") == org).count()
