"""Near-duplicate groups: texts whose sets of word shingles have a high Jaccard similarity.

The search is a grouped prefix join. Shingles have one global order, rare ones
first. Two sets of the required similarity must share a shingle among the
first few of each (the prefix), so only prefixes are joined.

1. Documents with the same size and prefix become one group, and the groups
   stand for their members until the last step. Copies thus never meet.
2. Of the groups that share a prefix shingle, one is the pivot. The others are
   paired with it, which gives pairs in proportion to the groups.
3. The pairs are expanded to their members and verified on whole sets: first one
   pivot for each set, then the others, unless links connect them by then.
4. Sets that share a shingle and are still unconnected are compared too, if the
   distances to their pivot allow it: Jaccard distance obeys the triangle
   inequality.

Connected components of the similar pairs are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockflow.llm.common import MOST_BROADCAST, bounded_broadcast, frozen, read

# Odd multipliers that combine the hashes of neighbouring words.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A shingle is frequent from this many texts on. The list of the most frequent
# ones is bounded: it only sets the order of shingles, never what is found.
FREQUENT = 32
MOST_FREQUENT = 400_000
HASHES_PER_BLOCK = 4_000_000


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``width`` words, A-Z in lower case.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # both ASCII only, as bytes
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    if not span:
        return hashed
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        mixed = (mixed ^ hashed[i:len(words) - span + 1 + i]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def frequent_shingles(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles found in the most texts, as sorted 32-bit hash heads, and their frequency classes.

    Every text is counted. Tasks send sorted blocks of hash heads, which take
    about three bytes a shingle, to one task per range of heads.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            heads = np.sort(np.concatenate([np.zeros(0, np.uint32), *held]))
            held.clear()
            cuts = np.searchsorted(heads, np.arange(1, ranges, dtype=np.uint64) * 2**32 // ranges)
            parts = [np.diff(p, prepend=np.uint32(0)).tobytes() for p in np.split(heads, cuts)]
            return pa.RecordBatch.from_arrays([pa.array(range(ranges), pa.int32()), pa.array(parts, pa.binary())], ["part", "heads"])

        for batch in batches:
            for text in batch[0]:
                held.append((shingles(text.as_py(), width) >> np.uint64(32)).astype(np.uint32))
                if len(held) % 1000 == 0 and sum(map(len, held)) > HASHES_PER_BLOCK:
                    yield block()
        yield block()

    def frequent(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(np.frombuffer(b.as_py(), np.uint32), dtype=np.uint32) for b in table["heads"]]
        heads, counts = np.unique(np.concatenate(parts), return_counts=True)
        keep = counts >= FREQUENT
        return pa.table({"head": heads[keep].astype(np.int64), "texts": counts[keep].astype(np.int64)})

    top = (
        documents.select("text").mapInArrow(blocks, "part int, heads binary")
        .groupBy("part").applyInArrow(frequent, "head long, texts long")
        .orderBy(F.desc("texts"), "head").limit(MOST_FREQUENT).toPandas().sort_values("head")
    )
    return top["head"].to_numpy(np.uint32), np.log2(top["texts"].to_numpy(float)).astype(np.int8)


def signatures(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, set id, group id and prefix of each document's shingle set, with the hash of its text."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, classes = shared.value
        for batch in batches:
            sizes, sets, groups, prefixes = [], [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), width)
                sets.append(xxhash.xxh3_64_intdigest(found.tobytes()))
                rare = n = len(found)
                if n and len(heads):
                    head = (found >> np.uint64(32)).astype(np.uint32)
                    at = np.minimum(np.searchsorted(heads, head), len(heads) - 1)
                    frequency = np.where(heads[at] == head, classes[at], 0)
                    rare = n - np.count_nonzero(frequency)
                    if rare < n:
                        found = found[np.lexsort((found, frequency))]
                prefix = found[: n + percent * -n // 100 + 1] if n else found
                sizes.append(n)
                # Texts near the core of a large family have few rare shingles. They get the lowest ids.
                level = min(15, 100 * rare // n) if n else 15
                groups.append(level << 59 | xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=n) >> 5)
                prefixes.append(prefix.view(np.int64))
            ids = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sets, groups)]
            lists = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, prefixes)], dtype=np.int32), np.concatenate([np.zeros(0, np.int64), *prefixes])
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), *ids, lists],
                ["doc_id", "text_hash", "n", "set_id", "group_id", "prefix"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sign, f"doc_id {kind}, text_hash long, n long, set_id long, group_id long, prefix array<long>"
    )


def shingle_sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``set_id`` and whole shingle set of the texts that ``wanted`` names by ``_id`` and ``_hash``."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), width).view(np.int64) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(sets, pa.list_(pa.int64()))], ["set_id", "shingles"])

    named = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return named.join(wanted, same).select("set_id", "text").mapInArrow(whole, "set_id long, shingles array<long>")


def verified(documents: DataFrame, pairs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """``pairs`` of set ids (a, b) with the sizes of their intersection and union, on whole sets."""
    # There are no more sets on either side than pairs, so one count bounds all three tables.
    few = pairs.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST
    sent = F.broadcast if few else bounded_broadcast
    names = sets.select("set_id", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    wanted = lambda side: sent(names.join(pairs.select(F.col(side).alias("set_id")), "set_id", "left_semi"))
    ours = shingle_sets(documents, wanted("a"), width).select(F.col("set_id").alias("a"), F.col("shingles").alias("_ours"))
    theirs = shingle_sets(documents, wanted("b"), width).select(F.col("set_id").alias("b"), F.col("shingles").alias("_theirs"))
    both = theirs.join(F.broadcast(pairs) if few else pairs, "b").join(ours, "a")
    common = F.size(F.array_intersect("_ours", "_theirs")).cast("long")
    return both.select("a", "b", common.alias("common"), (F.size("_ours") + F.size("_theirs") - common).alias("either")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``root``.

    Every round hangs each node's neighbours on the smallest of them, first the
    larger ones, then all smaller ones, until only stars around a root are left.
    """
    def hang(edges: DataFrame) -> DataFrame:
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        return edges.join(low, "u").select("u", "v", F.least("u", "m").alias("m"))

    def only_stars(edges: DataFrame) -> bool:
        """Whether every ``u`` has one ``v``, which is no ``u`` itself."""
        ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("ends")).filter("ends > 1").isEmpty()

    edges = frozen(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct())
    while not only_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = hang(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = hang(large)
        edges = frozen(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v"))).filter("u != v").distinct()
        )
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def similar(percent: int) -> Column:
    return 100 * F.col("common") >= percent * F.col("either")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate group of every document.

    Two texts are linked when the intersection of their shingle sets has at
    least ``percent`` hundredths of the size of their union. Returns for each
    row ``doc_id``, ``text_hash`` (of the text), ``n`` (size of the set) and
    ``component_id``: the smallest ``doc_id`` that can be reached by links.
    Null and empty texts are linked with nothing. Rows may repeat.
    """
    signed = frozen(signatures(documents.select("doc_id", "text"), width, percent))
    filled = signed.filter("n > 0")
    sets = frozen(
        filled.groupBy("set_id", "group_id").agg(
            F.min("n").alias("n"), F.min("doc_id").alias("low"),
            F.min(F.struct("doc_id", "text_hash")).alias("of"),
        ).select("set_id", "group_id", "n", "low", "of.doc_id", "of.text_hash")
    )
    tokens = filled.dropDuplicates(["group_id"]).select("group_id", F.explode("prefix").alias("token"))

    # A bucket holds the groups with one prefix shingle, or the sets of one group.
    pivots = tokens.groupBy("token").agg(F.min("group_id").alias("pivot"), F.max("group_id").alias("last")).filter("pivot != last")
    crowded = sets.groupBy("group_id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).filter("a != last")
    buckets = tokens.join(pivots.select("token", "pivot"), "token").unionByName(
        crowded.select(F.col("group_id").alias("token"), F.col("group_id").alias("pivot"), "group_id")
    )
    buckets = frozen(buckets)
    in_crowd = crowded.select("group_id", F.lit(True).alias("crowd"))
    sized = (
        sets.select("group_id", "set_id", "n").join(buckets.groupBy("group_id").agg(F.count(F.lit(1)).alias("shared")), "group_id")
        .join(in_crowd, "group_id", "left").withColumn("shared", F.when(F.col("crowd"), F.col("n")).otherwise(F.col("shared")))
    ).drop("crowd")
    first_sets = sized.groupBy(F.col("group_id").alias("pivot")).agg(
        F.min("n").alias("n_a"), F.max("shared").alias("shared_a"), F.min("set_id").alias("a")
    )
    placed = buckets.join(frozen(sized), "group_id").join(frozen(first_sets), "pivot").filter("set_id != a")
    sizes = {"n": "n_x", "shared": "shared_x", "n_a": "n_y", "shared_a": "shared_y"}
    pairs = frozen(placed.withColumnsRenamed(sizes).filter(possible(percent)).groupBy("a", F.col("set_id").alias("b")).count())

    # Each set meets first the pivot it shares most with. Pairs whose sets both link to one pivot need no more work.
    likely = pairs.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a"))
    first = frozen(verified(documents, frozen(likely), sets, width))
    linked = first.filter(similar(percent)).select(F.col("b").alias("node"), F.col("a").alias("root"))
    others = apart(pairs.join(first.select("a", "b"), ["a", "b"], "left_anti"), linked)
    second = frozen(first.unionByName(verified(documents, frozen(others.select("a", "b")), sets, width)))
    roots = components(second.filter(similar(percent)))
    rest = frozen(unconnected_pairs(second, placed, roots, percent))
    closer = verified(documents, rest, sets, width).filter(similar(percent)).select("a", "b")
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(closer))

    grouped = sets.select("set_id", "low").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("group", F.coalesce("root", "set_id"))
    lowest = grouped.groupBy("group").agg(F.min("low").alias("component_id"))
    found = grouped.select("set_id", "group").join(lowest, "group")
    out = signed.select("doc_id", "text_hash", "n", "set_id").join(found, "set_id", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "text_hash", "n", "group", component.alias("component_id"))


def shared_at_least(percent: int) -> Column:
    """How many shingles the prefixes of similar sets of sizes ``n_x`` and ``n_y`` share at least.

    Such sets have ``overlap`` shingles in common. Those of a prefix that are
    not among them are at most the rest of its set.
    """
    overlap = f"({percent} * (n_x + n_y) + {99 + percent}) div {100 + percent}"
    return F.expr(f"{overlap} + 1 - ({percent} * greatest(n_x, n_y) + 99) div 100")


def possible(percent: int) -> Column:
    """Whether sets can be similar by size (``n_``) and by prefix shingles that occur elsewhere (``shared_``)."""
    sized = F.expr(f"100 * least(n_x, n_y) >= {percent} * greatest(n_x, n_y)")
    return sized & (F.least("shared_x", "shared_y") >= shared_at_least(percent))


def with_root(df: DataFrame, roots: DataFrame, node: str) -> DataFrame:
    """``df`` with the root of column ``node`` as ``root_<node>``: the node itself if it has no links."""
    found = roots.select(F.col("node").alias(node), F.col("root").alias("_root"))
    return df.join(found, node, "left").withColumn(f"root_{node}", F.coalesce("_root", node)).drop("_root")


def apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs that links don't connect yet."""
    return with_root(with_root(pairs, roots, "a"), roots, "b").filter("root_a != root_b")


def unconnected_pairs(compared: DataFrame, placed: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in one bucket that neither its pivot ``a`` nor other links connect.

    A pair is left out when its sizes, its shared prefix shingles or its
    distances to the pivot rule out the required similarity.
    """
    distance = compared.select("a", F.col("b").alias("set_id"), (1 - F.col("common") / F.col("either")).alias("far"))
    known = (
        with_root(with_root(placed, roots, "a"), roots, "set_id").join(distance, ["a", "set_id"], "left")
        .select("token", "set_id", "n", "shared", F.col("root_set_id").alias("root"),
                (F.col("root_set_id") == F.col("root_a")).alias("near"), "far", (F.col("token") == F.col("group_id")).alias("crowd"))
    )
    # If a set must share k of its m shingles, one of any m - k + 1 is enough to find the
    # other: those in the smallest buckets. Of each pair, the set with fewer shingles counts.
    mine = Window.partitionBy("set_id", "crowd")
    ranked = known.join(placed.groupBy("token").agg(F.count(F.lit(1)).alias("members")), "token")
    ranked = ranked.withColumn("place", F.row_number().over(mine.orderBy("members", "token"))).withColumn("m", F.count(F.lit(1)).over(mine))
    side = lambda df, name: df.select("token", *[F.col(c).alias(f"{c}_{name}") for c in ("set_id", "n", "shared", "root", "far", "place", "m", "crowd")])
    x, y = side(ranked.filter(~F.col("near")), "x"), side(ranked, "y")
    place = F.when(F.struct("m_x", "set_id_x") < F.struct("m_y", "set_id_y"), F.col("place_x") - F.col("m_x")).otherwise(F.col("place_y") - F.col("m_y"))
    needed = F.col("crowd_x") | (place <= 1 - shared_at_least(percent))
    reach = F.coalesce(F.abs(F.col("far_x") - F.col("far_y")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    return (
        x.join(y, "token").filter((F.col("root_x") != F.col("root_y")) & possible(percent) & needed & reach)
        .select(F.least("set_id_x", "set_id_y").alias("a"), F.greatest("set_id_x", "set_id_y").alias("b")).distinct()
    )


def one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the smallest ``doc_id``, then text hash.

    Every column is kept. Texts without words stay, and so do rows of null id
    if their group has no other. Of rows with the same id and text one stays.
    """
    found = near_duplicates(documents, width, percent).filter("n > 0")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    rows = found.groupBy("group", "doc_id", "text_hash").count()
    best = found.groupBy("group").agg(F.min(order).alias("best"))
    kept = F.col("doc_id").eqNullSafe(F.col("best.id")) & (F.col("text_hash") == F.col("best.hash"))
    marked = frozen(rows.join(best, "group").filter(~kept | (F.col("count") > 1)).select("doc_id", "text_hash", kept.alias("kept")))

    def named(by: DataFrame) -> tuple[DataFrame, Column]:
        keys = by.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        return bounded_broadcast(keys), documents["doc_id"].eqNullSafe(keys["_id"]) & (F.xxhash64(documents["text"]) == keys["_hash"])

    single = documents.join(*named(marked), "left_anti")
    repeated = marked.filter("kept")
    if repeated.isEmpty():
        return single
    return single.unionByName(documents.join(*named(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    found = near_duplicates(read(spark, folder, "documents"), width=4, percent=85)
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id")
