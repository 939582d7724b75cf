"""Helpers that several text operators share."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stockflow.session import run_dir, shared_dir


# Rows that a table may have to be broadcast.
MOST_BROADCAST = 500_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words between ASCII white space; a null text has none."""
    return pa.array([len(t.as_py().split()) if t.is_valid else 0 for t in texts.cast(pa.binary())], pa.int64())


def frozen(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later steps read the same rows."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written once as Parquet to a fresh shared folder, so later steps read only the columns they need.

    A reader unpacks thousands of rows of a row group at once. Where a row
    takes a megabyte, ``rows_at_once`` keeps the row groups small.
    """
    folder = run_dir(df.sparkSession, job)
    writer = df.write.option("parquet.block.row.count.limit", rows_at_once) if rows_at_once else df.write
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bounded_broadcast(df: DataFrame, most_rows: int = MOST_BROADCAST) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``most_rows`` rows; else it is joined by a shuffle."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a small logistic regression (intercept last), by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        grad = x.T @ (weight * (p - y)) + ridge * beta
        hess = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def number_within(df: DataFrame, key: str, name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in any order.

    ``df`` must be frozen. Rows are ranked inside each of its partitions, and
    a table with one count per partition and key gives the offsets, so a key
    that holds a third of all rows is still numbered by many tasks.
    """
    row = F.monotonically_increasing_id()
    placed = df.withColumn("_part", F.shiftright(row, 33)).withColumn("_row", row)
    ranked = placed.withColumn("_rank", F.row_number().over(Window.partitionBy("_part", key).orderBy("_row")) - 1)
    counts = placed.groupBy("_part", key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ranked.join(offsets, ["_part", key])
    return out.withColumn(name, (F.col("_offset") + F.col("_rank")).cast("long")).drop("_part", "_row", "_rank", "_offset")
