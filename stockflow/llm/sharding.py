"""Shards of near-equal size, or of a fixed capacity, from indivisible groups of equal texts.

Groups are packed best-fit decreasing: sorted by size, each enters the shard
with the least room that still holds it. The shards are kept in order of their
room, so the right one is found by binary search. For a wanted number of
shards, the capacity is the smallest found for which that number suffices.

The packing reads how many groups there are of each size. Groups of different
sizes are few beside the corpus: n sizes take at least n * n / 2 bytes of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.bins import Pattern, best_fit, place
from stockflow.llm.common import frozen, number_within, read

# A group with more than this share of all rows is joined by a broadcast; there are fewer of them than its inverse.
HOT_SHARE = 1 / 4096


def fixed_capacity(groups: list[tuple[int, int]], capacity: int) -> list[Pattern]:
    """Few shards of at most ``capacity`` for (size, count) pairs in falling order; a larger group is a shard of its own."""
    alone = [(((size, 1),), count) for size, count in groups if size > capacity]
    return alone + best_fit(groups[len(alone):], capacity)


def near_equal(groups: list[tuple[int, int]], count: int) -> list[Pattern]:
    """At most ``count`` shards for (size, count) pairs in falling order.

    A group larger than a fair share of what is left gets a shard of its own.
    """
    rest, left, alone = list(groups), count, []
    total = sum(size * n for size, n in rest)
    while rest and left > 1 and rest[0][0] * left >= total:
        size, n = rest.pop(0)
        alone.append((((size, 1),), 1))
        rest[:0] = [(size, n - 1)] if n > 1 else []
        total, left = total - size, left - 1
    if not rest:
        return alone
    # With room for one more group than a fair share, a further shard is never opened.
    low = max(-(-total // left), rest[0][0])
    high = low + rest[0][0]
    while low < high:
        middle = (low + high) // 2
        if sum(times for _, times in best_fit(rest, middle)) <= left:
            high = middle
        else:
            low = middle + 1
    return alone + best_fit(rest, high)


def shard_documents(documents: DataFrame, count: int = 8, capacity: int | None = None) -> DataFrame:
    """Put each document into one of ``count`` shards of near-equal bytes; equal texts stay together.

    With a ``capacity`` in bytes, there are as many shards as best fit needs
    instead, and only a group of equal texts above it exceeds it.

    Returns ``doc_id``, ``size`` (bytes of the text and one more), the text's
    ``text_crc32`` and ``text_hash``, ``shard`` and ``slot``, its place there
    from 0. A null text counts as an empty one. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = frozen(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
    ))
    group = ["text_hash", "text_crc32"]
    groups = frozen(rows.groupBy(*group).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")))
    sizes = sorted(map(tuple, groups.groupBy("bytes").count().collect()), reverse=True)
    patterns = fixed_capacity(sizes, capacity) if capacity else near_equal(sizes, count)
    numbered = number_within(groups, "bytes", "_number")
    home = place(documents.sparkSession, patterns, "bytes", "_number")["bin"].cast("int")
    homes = frozen(numbered.select(*group, "rows", home.alias("shard")))
    is_hot = F.col("rows") > HOT_SHARE * (groups.agg(F.sum("rows")).first()[0] or 0)
    hot = rows.join(F.broadcast(homes.filter(is_hot).drop("rows")), group, "left")
    others = hot.filter("shard is null").drop("shard").join(homes.filter(~is_hot).drop("rows"), group)
    sharded = hot.filter("shard is not null").unionByName(others).select("doc_id", "size", *reversed(group), "shard")
    return number_within(frozen(sharded), "shard", "slot")


def write_shards(documents: DataFrame, placed: DataFrame, folder: str) -> None:
    """Write the documents below ``folder``, one subfolder per shard."""
    keys = placed.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "shard").distinct()
    same = documents["doc_id"].eqNullSafe(keys["_id"]) & (F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == keys["_hash"])
    documents.join(keys, same).drop("_id", "_hash").hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` in eight shards of near-equal bytes."""
    return shard_documents(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
