"""Document layout: line numbering, two-up sheets and gap-free report numbering.

Numbering windows are partitioned by the document key, so each document is
numbered in its own task and no window ever runs over one partition of all
facts. Folding lines into two-up rows reuses that partitioning: the fold's
aggregate groups by the document key plus the row number, which the window's
hash partitioning already satisfies, so the fold adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import shared_dir


def number_lines(df: DataFrame, doc_keys: list[str], order_by: list, name: str = "seq") -> DataFrame:
    """Number each document's lines 1..n in the given total order."""
    w = Window.partitionBy(*doc_keys).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def two_up_layout(lines: DataFrame, doc_keys: list[str], fields: list[str], seq: str = "seq",
                  with_notes: bool = False) -> DataFrame:
    """Fold each document's numbered lines into rows of two, side by side.

    With n lines and m = ceil(n / 2), row r holds line r on the left and line
    r + m on the right; the right side is null when r + m > n. Each side
    carries ``left_``/``right_`` copies of ``seq`` and ``fields``; with
    ``with_notes`` each side also gets a note, '' when it holds a line.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*doc_keys))
    m = F.ceil(n / 2).cast("int")
    placed = lines.withColumn("_m", m).withColumn("_left", F.col(seq) <= F.col("_m"))
    placed = placed.withColumn("row_no", F.when(F.col("_left"), F.col(seq)).otherwise(F.col(seq) - F.col("_m")))
    cols = [seq, *fields]
    aggs = []
    for side, is_left in (("left", True), ("right", False)):
        pick = F.col("_left") if is_left else ~F.col("_left")
        for c in cols:
            aggs.append(F.max(F.when(pick, F.col(c))).alias(f"{side}_{c}"))
        if with_notes:
            aggs.append(F.max(F.when(pick, F.lit(""))).alias(f"{side}_note"))
    folded = placed.groupBy(*doc_keys, "row_no").agg(*aggs)
    order = [*doc_keys, "row_no"]
    for side in ("left", "right"):
        order += [f"{side}_{c}" for c in cols]
        if with_notes:
            order.append(f"{side}_note")
    return folded.select(*order)


def unfold_two_up(sheet: DataFrame, doc_keys: list[str], fields: list[str], seq: str = "seq") -> DataFrame:
    """The inverse of ``two_up_layout``: one row per line again, in seq order."""
    cols = [seq, *fields]
    sides = F.array(
        *[F.struct(*[F.col(f"{side}_{c}").alias(c) for c in cols]) for side in ("left", "right")]
    )
    out = sheet.select(*doc_keys, F.explode(sides).alias("l")).filter(F.col(f"l.{seq}").isNotNull())
    return out.select(*doc_keys, *[F.col(f"l.{c}").alias(c) for c in cols])


def bucketed_numbering(df: DataFrame, part_keys: list[str], bucket, order_by: list, name: str) -> DataFrame:
    """Number rows 1..n within ``part_keys`` in ``order_by`` order, without one task per part.

    ``bucket`` must be a column that never decreases along ``order_by`` (for
    example a range of an existing number). Rows are ranked inside each
    (part, bucket), and each bucket's offset is the running count of the
    buckets before it, taken from a table with one row per bucket. A part that
    holds a third of all rows is thus still numbered by many tasks.
    """
    keyed = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*part_keys, "_bucket").orderBy(*order_by)
    ranked = keyed.withColumn("_rank", F.row_number().over(w))
    counts = keyed.groupBy(*part_keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part_keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part_keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ranked.join(offsets, [*part_keys, "_bucket"], "inner")
    out = out.withColumn(name, (F.col("_offset") + F.col("_rank")).cast("bigint"))
    return out.drop("_bucket", "_rank", "_offset")


# Rows per numbering bucket: small enough for one task to sort, large enough
# that the table of bucket offsets stays tiny.
BUCKET_ROWS = 1 << 20


def number_by_range(rows: DataFrame, order_by: list[str], name: str, within: list[str] = ()) -> DataFrame:
    """Number rows from 1 without gaps in ``order_by`` order, anew for each value of ``within``.

    Spark samples the order and cuts it into ranges of about equal size, so
    the work is even whatever the values are: sparse ids and one organisation
    with most of the rows are spread over all tasks. The sorted rows are
    stored once. A row's number is its place in its range plus the rows of
    earlier ranges, which a table with one row per range gives.
    """
    shared_dir(rows.sparkSession)
    ordered = rows.orderBy(*within, *order_by).checkpoint(eager=True)
    # The upper bits of this id name the range, the lower 33 count its rows from 0.
    placed = ordered.withColumn("_id", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_id", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.col("_id").bitwiseAND((1 << 33) - 1) + F.col("_offset") + 1
    numbered = placed.join(offsets, "_range").withColumn(name, place).drop("_id", "_range", "_offset")
    if within:
        first = numbered.groupBy(*within).agg(F.min(name).alias("_first"))
        numbered = numbered.join(first, list(within)).withColumn(name, F.col(name) - F.col("_first") + 1).drop("_first")
    return numbered


def renumber_rows(report: DataFrame, org: str = "org_id", old: str = "row_no", name: str = "row_no") -> DataFrame:
    """Gap-free 1..N over all rows, by numeric organisation id and then the old number."""
    return number_by_range(report.withColumnRenamed(old, "_old"), [org, "_old"], "_new").withColumnRenamed("_old", old).withColumn(
        name, F.col("_new")).drop("_new")
