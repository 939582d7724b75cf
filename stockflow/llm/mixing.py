"""Mixes of sources in set proportions, by whole copies of documents.

A source's share of the mix divided by its size is the number of copies that
each of its documents is due, rarely a whole number. Pivotal rounding makes it
whole: two documents with fractional copies pass words from one to the other,
at random and without bias, until one of them is whole. The words of a source
thus stay at its target, but for the last document, which finds no partner.

That document must be small, so the few large ones of a source go first, each
against all smaller documents of its source at once. The others are rounded in
groups of bounded size; what a group leaves over meets what other groups of
its source leave, level by level, until one document per source remains.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.common import bounded_broadcast, frozen, number_within, read, word_count

# A document is large if it holds more than this part of its source's words; a source has fewer than this many.
LARGE = 256
# Documents that one group rounds.
GROUP = 16_384


def source_targets(rows: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """The words that each ``source`` gets: ``source_size`` and ``target``.

    Sources take the ``weights`` in turn, in the order of their names, null
    last, and share the words of all ``rows`` by them. None gets more than
    ``most`` times its own words; the others share what that leaves.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_documents"))
    ranked = number_within(frozen(sources.orderBy(F.asc_nulls_last("source")).withColumn("_all", F.lit(0))), "_all", "_place")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_place") % len(weights) + 1).cast("int"))
    ranked = frozen(ranked.withColumn("_weight", turn).drop("_all", "_place"))
    level, total = 0.0, ranked.agg(F.sum("source_size")).first()[0] or 0
    # Each round raises the words per weight; sources that reach their limit stay there.
    while True:
        full = F.col("source_size") * most <= F.col("_weight") * level
        taken, sharing = ranked.agg(
            F.sum(F.when(full, F.col("source_size") * most).otherwise(0.0)), F.sum(F.when(~full, F.col("_weight")).otherwise(0.0))
        ).first()
        raised = max(level, (total - taken) / sharing) if sharing else level
        if math.isclose(raised, level, rel_tol=1e-12):
            break
        level = raised
    return ranked.withColumn("target", F.least(F.col("source_size") * float(most), F.col("_weight") * level)).drop("_weight")


def settle_large(sizes: list[int], rate: float, total: int, most: float, seed: int) -> tuple[list[int], float]:
    """Whole copies of a source's large documents, largest first, and the copies that its other documents are then due.

    ``total`` counts all words of the source. Words go to or from all smaller
    documents alike, as far as their copies stay between 0 and ``most``.
    """
    rng, copies = random.Random(seed), []
    for size in sizes:
        total -= size
        part = rate - math.floor(rate)
        up, down = min((1 - part) * size, rate * total), min(part * size, (most - rate) * total)
        moved = 0.0
        if part and up + down:
            moved = up if rng.random() * (up + down) < down else -down
        copies.append(min(round(rate + moved / size), math.floor(most)))
        if total:
            rate = min(max(rate - moved / total, 0.0), most)
    return copies, rate


def settle_pairs(sizes: list[int], parts: list[float], seed: int) -> list[float]:
    """``parts`` of copies after pairing: all are 0 or 1 but for one at most, and the words due stay the same."""
    rng, parts, waiting = random.Random(seed), list(parts), None
    for i, size in enumerate(sizes):
        if not 0 < parts[i] < 1:
            continue
        if waiting is None:
            waiting = i
            continue
        j = waiting
        up, down = min((1 - parts[i]) * size, parts[j] * sizes[j]), min(parts[i] * size, (1 - parts[j]) * sizes[j])
        moved = up if rng.random() * (up + down) < down else -down
        waiting = None
        for k, change in ((i, moved), (j, -moved)):
            part = parts[k] + change / sizes[k]
            parts[k] = float(round(part)) if abs(part - round(part)) < 1e-9 else part
            if 0 < parts[k] < 1:
                waiting = k
    return parts


def mix_copies(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target.

    Needs ``doc_id``, ``source`` and ``text``, and returns no other columns of
    ``documents``: ``doc_id``, ``text_hash``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (see ``source_targets``), ``copies`` (at most
    ``most``) and ``taken`` (words times copies). Documents without words are
    not taken. Repeated rows are documents of their own. The same table and
    ``seed`` give the same mix, however the rows are stored.
    """
    rows = frozen(documents.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count("text").alias("size")
    ))
    targets = frozen(source_targets(rows, weights, most).withColumnRenamed("source", "_source"))
    item = F.struct("size", "doc_id", "text_hash")
    is_large = F.col("size") * LARGE > F.col("source_size")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def of_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
        return rows.join(bounded_broadcast(sources), rows["source"].eqNullSafe(sources["_source"])).drop("_source")

    @F.arrow_udf("struct<copies: array<int>, rate: double>")
    def large(sizes: pa.Array, rates: pa.Array, totals: pa.Array, seeds: pa.Array) -> pa.Array:
        found = [settle_large(*row, most, s) for *row, s in zip(*(c.to_pylist() for c in (sizes, rates, totals, seeds)))]
        return pa.array([{"copies": c, "rate": r} for c, r in found], pa.struct([("copies", pa.list_(pa.int32())), ("rate", pa.float64())]))

    @F.arrow_udf("array<double>")
    def paired(sizes: pa.Array, parts: pa.Array, seeds: pa.Array) -> pa.Array:
        found = [settle_pairs(*row) for row in zip(*(c.to_pylist() for c in (sizes, parts, seeds)))]
        return pa.array(found, pa.list_(pa.float64()))

    settled = of_source(rows, targets).filter(is_large).groupBy("source", "source_size", "target").agg(
        F.sort_array(F.collect_list(item), asc=False).alias("items")
    )
    settled = frozen(settled.withColumn("large", large("items.size", rate, "source_size", F.hash("source", F.lit(seed)))))
    done = settled.select("source", "source_size", "target", F.explode(F.arrays_zip("items", F.col("large.copies").alias("copies"))).alias("r"))
    done = done.select("source", "source_size", "target", "r.items.*", F.col("r.copies").alias("copies"))

    left = settled.select(F.col("source").alias("_other"), F.col("large.rate").alias("left"))
    targets = frozen(targets.join(left, targets["_source"].eqNullSafe(left["_other"]), "left").drop("_other"))
    due = F.when(F.col("size") > 0, F.coalesce("left", rate)).otherwise(0.0)
    groups = F.ceil(F.col("n_documents") / GROUP)
    open_rows = of_source(rows, targets).filter(~is_large | (F.col("size") == 0)).select(
        "source", "source_size", "target", "size", "doc_id", "text_hash", F.floor(due).cast("int").alias("whole"),
        (due - F.floor(due)).alias("part"), F.pmod(F.xxhash64("doc_id", "text_hash"), groups).alias("group"),
    )
    most_groups, level = math.ceil((targets.agg(F.max("n_documents")).first()[0] or 0) / GROUP), 0
    while True:
        same = ["source", "source_size", "target", "group"]
        lists = open_rows.groupBy(*same).agg(F.sort_array(F.collect_list(F.struct(item.alias("item"), "whole", "part"))).alias("items"))
        after = paired("items.item.size", "items.part", F.hash("source", "group", F.lit(level), F.lit(seed)))
        lists = lists.withColumn("part", after).select(*same, F.explode(F.arrays_zip("items", "part")).alias("r"))
        level_rows = frozen(lists.select(*same, "r.items.item.*", "r.items.whole", "r.part"))
        last = most_groups <= 1
        is_whole = F.lit(True) if last else F.col("part").isin(0.0, 1.0)
        done = done.unionByName(
            level_rows.filter(is_whole).withColumn("copies", F.col("whole") + F.round("part").cast("int")).drop("whole", "part", "group")
        )
        if last:
            break
        open_rows = level_rows.filter(~is_whole).withColumn("group", F.floor(F.col("group") / GROUP))
        most_groups, level = math.ceil(most_groups / GROUP), level + 1
    return done.select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``mix_copies`` says, with all its columns.

    Of rows that are equal in id, source and text, one stands for all.
    """
    times = copies.groupBy(*[F.col(c).alias(f"_{c}") for c in ("doc_id", "source", "text_hash")]).agg(F.sum("copies").alias("_times"))
    own = documents.withColumn("_own_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "source", "_own_hash"])
    same = own["doc_id"].eqNullSafe(times["_doc_id"]) & own["source"].eqNullSafe(times["_source"]) & (own["_own_hash"] == times["_text_hash"])
    taken = own.join(times.filter("_times > 0"), same)
    return taken.withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(*[documents[c] for c in documents.columns])


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` mixed with source weights 5, 2 and 1, none more than three times."""
    mixed = mix_copies(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
