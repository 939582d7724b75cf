"""The trie of conversation beginnings: which turns conversations share from the start.

Conversations are sorted by their turns, so those that begin alike are
neighbours, and a node of the trie is an interval of them. How many turns
neighbours share is kept in a table of range minima, in which every prefix
finds the left and the right end of its interval by binary search.

Each task does so for blocks of sorted conversations. An interval that touches
the edge of a block may go on beyond it: such open nodes, a few per block, are
passed on with what hangs on them, sorted and treated as a smaller table of
the same kind, until one block holds everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import frozen, stored, word_count

# Most conversations, and about the most bytes of their paths, that one block holds.
BLOCK_ROWS, BLOCK_BYTES = 50_000, 32 << 20
# A path has 24 bytes per turn: the digest of role and text, and the number of words.
TURN = 24
ROW = "at long, path binary, low long, n long, kids long, leaves long, saved long"
OUTPUT = f"kind string, {ROW}, depth long, parent long, ends string"
NO_ENDS = hashlib.sha256(b"").hexdigest()


class RangeMinima:
    """Minima of all ranges of an array whose lengths are powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (width := 1 << len(self.levels)) <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-(width // 2)], self.levels[-1][width // 2:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each range, both ends included."""
        out, sizes = np.empty(len(first), self.levels[0].dtype), last - first + 1
        for k, level in enumerate(self.levels):
            here = np.flatnonzero(sizes >> k == 1)
            out[here] = np.minimum(level[first[here]], level[last[here] - (1 << k) + 1])
        return out

    def left_end(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest l for which all values after l, up to ``at``, are ``least`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            start = np.maximum(at - (1 << k) + 1, 0)
            at -= ((at >= 1 << k) & (self.levels[k][np.minimum(start, len(self.levels[k]) - 1)] >= least)) << k
        return at

    def right_end(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The largest r for which all values after ``at``, up to r, are ``least`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            start = np.minimum(at + 1, len(self.levels[k]) - 1)
            at += ((at + (1 << k) < len(self.levels[0])) & (self.levels[k][start] >= least)) << k
        return at


def shared_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many leading turns each row shares with the row before; -1 for the first."""
    shared, depth, alike = np.zeros(len(lengths), np.int64), 0, np.arange(1, len(lengths))
    shared[:1] = -1
    while len(alike):
        alike = alike[np.minimum(lengths[alike - 1], lengths[alike]) > depth]
        alike = alike[(turns[starts[alike - 1] + depth] == turns[starts[alike] + depth]).all(axis=1)]
        shared[alike] += 1
        depth += 1
    return shared


def running(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))


def added(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Whole numbers summed by place."""
    out = np.zeros(size, np.int64)
    np.add.at(out, places, values)
    return out


def block_nodes(rows: pa.Table, first_at: int, is_first: bool, is_last: bool) -> Iterator[dict]:
    """The nodes of one block of sorted rows, as columns of ``OUTPUT``.

    A row stands for ``n`` conversations that begin with ``path``. What lies
    below it is finished already: ``kids`` nodes hang on it, with ``leaves``
    and ``saved`` words in all. ``node`` entries are finished nodes, ``open``
    ones rows for the next level. ``answer`` entries name the node at which a
    row ends, or the open entry that stands for it, and ``piece`` entries hold
    the ids of conversations that end at an open node.
    """
    paths = rows["path"].to_pylist()
    low, n, row_kids, row_leaves, row_saved = (rows[c].to_numpy() for c in ("low", "n", "kids", "leaves", "saved"))
    lengths = np.array([len(p) // TURN for p in paths])
    turns, starts = np.frombuffer(b"".join(paths), ">i8").reshape(-1, 3), running(lengths)[:-1]
    shared = shared_turns(turns, starts, lengths)
    minima = RangeMinima(shared)

    # Every prefix is a candidate at the row where it first appears; these are in depth-first order.
    new = lengths - shared
    first = running(new)[:-1]
    row = np.repeat(np.arange(len(paths)), new)
    depth = shared[row] + 1 + np.arange(len(row)) - first[row]

    def node_of(at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        left = minima.left_end(at, depth)
        return first[left] + depth - shared[left] - 1

    right = minima.right_end(row, depth)
    parent = np.where(depth > 0, node_of(row, np.maximum(depth - 1, 0)), -1)
    below, end_of_row = parent >= 0, node_of(np.arange(len(paths)), lengths)
    size = len(row)
    members = running(n)[right + 1] - running(n)[row]
    smallest = RangeMinima(low).between(row, right)
    words = np.zeros(size, np.int64)
    words[below] = turns[starts[row[below]] + depth[below] - 1, 2]
    kids = np.bincount(parent[below], minlength=size) + added(end_of_row, row_kids, size)
    last_below = np.searchsorted(row, right, side="right")

    def in_subtree(own: np.ndarray, of_rows: np.ndarray) -> np.ndarray:
        return running(own)[last_below] - running(own)[:-1] + running(of_rows)[right + 1] - running(of_rows)[row]

    leaves, saved = in_subtree(kids == 0, row_leaves), in_subtree((members - 1) * words, row_saved)
    is_open = np.zeros(size, bool) if is_last else (row == 0) | (right == len(paths) - 1)

    # What hangs on an open node without lying below another one goes to the next level.
    inner = is_open & below
    own = members - added(parent[inner], members[inner], size)
    hanging = ~is_open & below & is_open[parent]
    passed = np.flatnonzero(is_open & (own > 0))
    at = np.full(size, -1)
    at[passed] = first_at + np.arange(len(passed))
    of = lambda values, from_rows: (added(parent[hanging], values[hanging], size) + added(end_of_row, from_rows, size))[passed]
    path_of = lambda i: paths[row[i]][:depth[i] * TURN]
    yield {
        "kind": "open", "at": at[passed], "path": [path_of(i) for i in passed], "low": smallest[passed], "n": own[passed],
        "kids": of(np.ones(size, np.int64), row_kids), "leaves": of(leaves, row_leaves), "saved": of(saved, row_saved),
    }

    done = np.flatnonzero(~is_open)
    ends: list[str | None] = [NO_ENDS if is_first else None] * size
    if is_first:
        # Rows that end at one node are neighbours, in the order of their ids.
        bounds = np.flatnonzero(np.append(True, end_of_row[1:] != end_of_row[:-1]))
        pieces = []
        for a, b in zip(bounds, [*bounds[1:], len(paths)]):
            node, ids = end_of_row[a], ",".join(map(str, low[a:b].tolist()))
            if is_open[node]:
                pieces.append((hashlib.md5(paths[a]).digest(), int(low[a]), ids))
            else:
                ends[node] = hashlib.sha256(ids.encode()).hexdigest()
        keys, lows, texts = zip(*pieces) if pieces else ((), (), ())
        yield {"kind": "piece", "path": keys, "low": lows, "ends": texts}
    else:
        node = end_of_row
        yield {
            "kind": "answer", "at": rows["at"].to_numpy(), "parent": pa.array(at[node], mask=~is_open[node]),
            "low": pa.array(smallest[node], mask=is_open[node]),
        }
    above, known = parent[done], (depth[done] > 0) & ~is_open[parent[done]]
    yield {
        "kind": "node", "low": smallest[done], "depth": depth[done], "n": members[done], "kids": kids[done], "leaves": leaves[done],
        "saved": saved[done], "parent": pa.array(smallest[above], mask=~known), "at": pa.array(at[above], mask=~hanging[done]),
        "path": None if is_first else [hashlib.md5(path_of(i)).digest() for i in done], "ends": [ends[i] for i in done],
    }


def level_output(rows: DataFrame, is_first: bool, is_last: bool, block_rows: int) -> DataFrame:
    """The entries of all blocks of ``rows``; the last level has one block."""
    names = [f.split()[0] for f in OUTPUT.split(", ")]
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in OUTPUT.split(", ")])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, at = [], TaskContext.get().partitionId() << 40

        def finished() -> Iterator[pa.RecordBatch]:
            nonlocal at
            for found in block_nodes(pa.Table.from_batches(waiting), at, is_first, is_last):
                size = len(found["low"])
                columns = [pa.array([found["kind"]] * size, pa.string())]
                for name in names[1:]:
                    values = found.get(name)
                    columns.append(pa.nulls(size, schema.field(name).type) if values is None else pa.array(values, schema.field(name).type))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
            at += sum(len(b) for b in waiting) * 2 + waiting[0]["path"].nbytes
            waiting.clear()

        for batch in batches:
            while len(batch):
                room = len(batch) if is_last else block_rows - sum(len(b) for b in waiting)
                waiting.append(batch[:room])
                batch = batch[room:]
                full = sum(len(b) for b in waiting) >= block_rows or sum(b["path"].nbytes for b in waiting) >= BLOCK_BYTES
                if full and not is_last:
                    yield from finished()
        if waiting:
            yield from finished()

    ordered = rows.coalesce(1).sortWithinPartitions("path", "low") if is_last else rows.orderBy("path", "low")
    return stored(ordered.mapInArrow(entries, OUTPUT), "prefix-trie")


def joined_digests(pieces: DataFrame) -> DataFrame:
    """The digest of each node's ids, read piece by piece, so that no node's ids are ever held at once."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            found = []
            for path, text in zip(batch["path"].to_pylist(), batch["ends"]):
                if path != key:
                    if digest:
                        found.append((key, digest.hexdigest()))
                    key, digest = path, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(text.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.binary(), pa.string()))], ["path", "joined"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["path", "joined"])

    return pieces.repartition("path").sortWithinPartitions("path", "low").mapInArrow(digests, "path binary, joined string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row of ``ROW`` per conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    coded = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.concat(digest, F.lpad(F.hex(word_count("text")), 16, "0")).alias("code")
    )
    paths = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "code"))).alias("t"))
    paths = paths.select("conv_id", F.unhex(F.array_join("t.code", "")).alias("path"))
    if conversations is not None:
        ids = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        paths = paths.join(ids, "conv_id", "full")
    none = F.lit(0).cast("long")
    return paths.select(
        none.alias("at"), F.coalesce("path", F.lit(b"")).alias("path"), F.col("conv_id").alias("low"), F.lit(1).cast("long").alias("n"),
        none.alias("kids"), none.alias("leaves"), none.alias("saved"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The nodes of the trie of all conversations' beginnings.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; other columns are ignored. Turns are ordered by ``turn``, null
    first, and those with equal numbers in a fixed order. A null role or text
    counts as an empty one, and rows without ``conv_id`` belong to no
    conversation. ``conversations`` may name conversations without turns.

    Returns one row per distinct sequence of first turns, from the root that
    has none: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (of its subtree), ``saved_tokens`` (words that need not be
    processed again when beginnings are shared, summed over its subtree) and
    ``ends_sha256`` (digest of the ids of members that have no further turn).
    Without conversations there are no nodes.
    """
    rows, levels, before = frozen(conversation_paths(turns, conversations)), [], None
    while True:
        count = rows.count()
        if before and count * 2 > before:
            # Long chains of nested beginnings stay open; larger blocks close them.
            block_rows *= 2
        before, is_last = count, count <= block_rows
        levels.append(level_output(rows, not levels, is_last, block_rows))
        if is_last:
            break
        rows = levels[-1].filter("kind = 'open'").select(*rows.columns)

    def nodes(level: int) -> DataFrame:
        return levels[level].filter("kind = 'node'")

    found, answers = [nodes(len(levels) - 1)], None
    for level in reversed(range(1, len(levels))):
        named = levels[level].filter("kind = 'answer'").select(F.col("at").alias("hung"), "low", F.col("parent").alias("next"))
        if answers is not None:
            later = answers.select(F.col("hung").alias("next"), F.col("low").alias("later"))
            named = named.join(later, "next", "left").withColumn("low", F.coalesce("low", "later"))
        answers = named.select("hung", "low")
        above = answers.withColumnRenamed("low", "above")
        lower = nodes(level - 1)
        resolved = lower.join(above, lower["at"] == above["hung"], "left").withColumn("parent", F.coalesce("parent", "above"))
        found.append(resolved.select(*lower.columns))
    merged = reduce(DataFrame.unionByName, found)
    if len(levels) > 1:
        digests = joined_digests(levels[0].filter("kind = 'piece'"))
        merged = merged.join(digests, "path", "left").withColumn("ends", F.coalesce("ends", "joined", F.lit(NO_ENDS)))
    return merged.select(
        F.col("low").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("kids").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )
