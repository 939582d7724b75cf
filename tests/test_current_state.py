"""Keyed current-state tables: late lower revisions, re-sent copies and reruns.

All purchase lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.plans import replenishment
from stockflow.sources.keyed import read_keyed, read_state, upsert, write_state


def _line(line_id, revision, qty):
    return (line_id, revision, f"PO{line_id}", 1, 2, 3, dt.date(2024, 4, 25), D(qty), D(qty), "C",
            dt.datetime(2024, 4, 1, 8, revision))


def _source(spark, folder, rows):
    spark.createDataFrame(rows, schemas.PURCHASE_LINE).write.parquet(f"{folder}/purchase_line.parquet")
    return str(folder)


def test_late_lower_revision_never_replaces_a_higher_one(spark, tmp_path):
    target = str(tmp_path / "current")
    first = _source(spark, tmp_path / "first", [_line(1, 3, 30), _line(2, 1, 10), _line(2, 1, 10)])
    late = _source(spark, tmp_path / "late", [_line(1, 2, 20), _line(2, 2, 12), _line(3, 1, 5)])
    replenishment.purchase_line_current_job(spark, first, target)
    out = replenishment.purchase_line_current_job(spark, late, target)
    rows = sorted(map(tuple, out.collect()))
    got = {r[0]: (r[1], r[2], r[9]) for r in rows}
    assert got == {1: (3, 2, D(30)), 2: (2, 2, D(12)), 3: (1, 1, D(5))}
    again = replenishment.purchase_line_current_job(spark, late, target)
    assert sorted(map(tuple, again.collect())) == rows


def _written(folder) -> dict:
    """When each data file below ``folder`` was written."""
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def test_a_small_update_rewrites_only_its_part_and_old_copies_go(spark, tmp_path):
    table, rows = tmp_path / "table", lambda *r: spark.createDataFrame(list(r), "k long, v long")
    upsert(spark, str(table), ["k"], rows(*((k, 0) for k in range(200))), parts=8)
    first = _written(table)
    assert len({f.rsplit("/", 1)[0] for f in first}) == 8
    for value in (1, 2, 5):
        upsert(spark, str(table), ["k"], rows((7, value)))
        assert {f: t for f, t in _written(table).items() if f in first}.items() <= first.items()
    # Seven parts are untouched, and the updated one has two copies however often it is updated.
    assert len({f.rsplit("/", 1)[0] for f in _written(table)}) == 9
    assert len(set(_written(table)) & set(first)) >= 7
    state = {r.k: r.v for r in read_keyed(spark, str(table), rows((1, 1)).schema).collect()}
    assert state == {k: 5 if k == 7 else 0 for k in range(200)}


def test_rejected_keys_leave_and_may_return(spark, tmp_path):
    table, rows = str(tmp_path / "table"), lambda *r: spark.createDataFrame(list(r), "k long, v long")
    read = lambda: {tuple(r) for r in read_keyed(spark, table, rows((1, 1)).schema).collect()}
    assert read_keyed(spark, table, rows((1, 1)).schema) is None
    upsert(spark, table, ["k"], rows((1, 1), (2, -2), (None, 4)), F.col("v") > 0)
    assert read() == {(1, 1), (None, 4)}
    upsert(spark, table, ["k"], rows((1, -1), (2, 2), (None, -4)), F.col("v") > 0)
    upsert(spark, table, ["k"], rows((3, 3)).limit(0), F.col("v") > 0)
    assert read() == {(2, 2)}


def test_a_state_file_cut_off_by_a_crash_leaves_the_earlier_state(spark, tmp_path):
    write_state(spark, str(tmp_path), [1])
    write_state(spark, str(tmp_path), [2])
    # Deliberately cut off, checksum file included.
    (tmp_path / "_state" / "1.json").write_text("[1, [")
    (tmp_path / "_state" / ".1.json.crc").unlink()
    assert read_state(spark, str(tmp_path)) == [1]
    write_state(spark, str(tmp_path), [3])
    assert read_state(spark, str(tmp_path)) == [3]
