"""Forecast of daily outbound from a plan row's whole history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import QTY_TOTAL, as_date, date_lit, is_outbound
from stockflow.operators.clean import PLAN_KEY, distinct_movements
from stockflow.session import shared_dir


def demand_forecast(movement: DataFrame, since, as_of, days: int = 10) -> DataFrame:
    """Expected outbound of each of the ``days`` after ``as_of``, for every plan row with outbound from ``since`` on.

    A plan row's daily mean is scaled by how busy the weekday is over all plan
    rows. Single rows move too rarely for weekdays of their own, and a mean of
    few days follows chance more than demand.
    """
    since, as_of = as_date(since), as_date(as_of)
    past = F.col("move_date").between(date_lit(since), date_lit(as_of)) & is_outbound() & (F.col("qty") > 0)
    postings = distinct_movements(movement.filter(past), [*PLAN_KEY, "move_date", "qty"])
    by_weekday = [F.sum(F.when(F.weekday("move_date") == i, F.col("qty"))).cast(QTY_TOTAL).alias(f"day_{i}") for i in range(7)]
    shared_dir(movement.sparkSession)
    rows = postings.groupBy(*PLAN_KEY).agg(F.sum("qty").cast("double").alias("total"), *by_weekday).checkpoint(eager=True)

    history = [since + dt.timedelta(i) for i in range((as_of - since).days + 1)]
    sums = [float(s or 0) for s in rows.agg(*[F.sum(f"day_{i}") for i in range(7)]).first()]
    mean = sum(sums) / len(history) or 1.0

    def busy(weekday: int) -> float:
        seen = sum(d.weekday() == weekday for d in history)
        return sums[weekday] / seen / mean if seen else 1.0

    ahead = [as_of + dt.timedelta(i) for i in range(1, days + 1)]
    predicted = [F.struct(date_lit(d).alias("date"), (F.col("total") * (busy(d.weekday()) / len(history))).alias("qty")) for d in ahead]
    return rows.select(*PLAN_KEY, F.explode(F.array(*predicted)).alias("f")).select(
        *PLAN_KEY, F.col("f.date").alias("forecast_date"), F.col("f.qty").alias("predicted_qty")
    )
