"""Cleaning steps every job shares: re-sent copies and change logs.

Re-sent rows are exact copies, so de-duplicating on the projected columns is
the same as de-duplicating on the business key. Projecting first keeps the
shuffle narrow, and grouping on all columns keeps Spark on the hash-aggregate
path (no per-group buffers). Copies are rare, so a hash table over an input
split would hold all its rows and remove next to none: rows are dealt out by
their key first, and each task then holds only its share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import date_lit

PLAN_KEY = ["org_id", "warehouse_id", "item_id"]


# Bytes of input files for each partition of ``spread``: some 400,000 postings.
PARTITION_BYTES = 8 << 20


def input_bytes(df: DataFrame) -> int:
    """Bytes of the files behind ``df``, as Spark listed them on opening; other sources count as none."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = [leaf.relation() for leaf in map(leaves.apply, range(leaves.size())) if leaf.nodeName().startswith("LogicalRelation")]
    return sum(r.location().sizeInBytes() for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation")


def spread(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows dealt out by ``key`` to all of the session's shuffle partitions, or to more if the input is large.

    The number of partitions grows with the input files, so that the memory
    of a task does not. Adaptive execution merges partitions by their
    compressed size, which says little of the memory that hashing or sorting
    them takes. It leaves these.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, -(-input_bytes(df) // PARTITION_BYTES)), *key)


def distinct_rows(df: DataFrame, key: list[str] | str, columns: list[str]) -> DataFrame:
    """One row per ``key`` for tables whose rows with equal keys are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(dict.fromkeys([*keys, *columns]))
    return spread(df.select(*cols), keys).distinct()


def distinct_movements(movement: DataFrame, columns: list[str]) -> DataFrame:
    """Stock postings once per movement_id, restricted to ``columns``.

    Apply row filters before calling: they then reach the Parquet scan.
    """
    return distinct_rows(movement, "movement_id", columns)


def approved_demand(shop_order: DataFrame, columns: list[str]) -> DataFrame:
    """Approved (doc_status 'C') shop demand lines, once per order_line_id."""
    return distinct_rows(shop_order.filter(F.col("doc_status") == "C"), "order_line_id", columns)


PURCHASE_COLUMNS = [
    "line_id",
    "revision",
    "po_no",
    "org_id",
    "warehouse_id",
    "item_id",
    "due_date",
    "order_qty",
    "open_qty",
    "doc_status",
    "revised_at",
]


def current_purchase_lines(purchase_line: DataFrame) -> DataFrame:
    """The current state of each purchase line: the row of its highest revision.

    The result does not depend on the order rows arrive in, and applying the
    same log twice gives the same table. Status filters belong after this
    step: an approved older revision must not shadow a newer draft.
    """
    rest = [c for c in PURCHASE_COLUMNS if c != "line_id"]
    out = purchase_line.groupBy("line_id").agg(F.max_by(F.struct(*rest), "revision").alias("cur"))
    cols = [F.col("line_id"), F.col("cur.revision").alias("revision")]
    cols += [F.col(f"cur.{c}").alias(c) for c in rest if c != "revision"]
    return out.select(*cols)


def counted_purchase_lines(purchase_line: DataFrame, as_of) -> DataFrame:
    """Current lines that count as expected arrivals after ``as_of``.

    Approved (doc_status 'C'), still open and due after ``as_of``; lines
    without a due date never count.
    """
    cur = current_purchase_lines(purchase_line)
    return cur.filter(
        (F.col("doc_status") == "C") & (F.col("open_qty") > 0) & (F.col("due_date") > date_lit(as_of))
    )
