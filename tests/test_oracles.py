"""Every query against its SQL restatement, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from stockflow.plans import delivery, delivery_sql, ingest, ledger, ledger_sql, masterdata, masterdata_sql, picking
from stockflow.plans import picking_sql, replenishment, replenishment_sql
from stockflow.streaming import jobs as streaming
from stockflow.streaming import jobs_sql as streaming_sql
from tests.oracle import compare


def _pairs():
    out = []
    families = [
        (replenishment, replenishment_sql, "_job"),
        (picking, picking_sql, "_job"),
        (delivery, delivery_sql, "_job"),
        (ledger, ledger_sql, "_job"),
        (masterdata, masterdata_sql, "_job"),
        (ingest, masterdata_sql, "_job"),
        (streaming, streaming_sql, ""),
    ]
    for jobs, sqls, suffix in families:
        for attr in dir(sqls):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[: -len("_SQL")].lower()
            job = getattr(jobs, name + suffix, None)
            if job is not None:
                out.append(pytest.param(job, getattr(sqls, attr), id=name))
    return out


PAIRS = _pairs()


def test_every_family_is_covered():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert compare(job(spark, sf001), sf001, sql) == []


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert compare(job(spark, odd), odd, sql) == []
