"""Packing of items into bins by a histogram of their sizes.

Only the histogram is packed, in one process. Items of one size are alike, so
each item finds its bin from its size and its number among the items of that
size, in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# What bins of one kind hold, as (size, items) pairs, and how many such bins there are.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def best_fit(items: Iterable[tuple[int, int]], capacity: int) -> list[Pattern]:
    """Best-fit decreasing of (size, count) pairs, which come in falling order of size.

    Each item enters the fullest bin with room for it. Bins with equal contents
    are handled as one, so the time depends on the number of sizes, not of items.
    """
    rooms: list[tuple[int, int]] = []
    contents: list[list[tuple[int, int]]] = []
    times: list[int] = []
    for size, count in items:
        while count:
            at = bisect_left(rooms, (size, -1))
            old = rooms.pop(at) if at < len(rooms) else None
            room = old[0] if old else capacity
            fits = min(room // size, count)
            bins = count // fits
            if old and bins >= times[old[1]]:
                kind, bins = old[1], times[old[1]]
            else:
                kind = len(contents)
                contents.append(list(contents[old[1]]) if old else [])
                times.append(bins)
                if old:
                    times[old[1]] -= bins
                    insort(rooms, old)
            contents[kind].append((size, fits))
            count -= fits * bins
            if room > fits * size:
                insort(rooms, (room - fits * size, kind))
    return [(tuple(c), t) for c, t in zip(contents, times)]


class Places:
    """Where each item goes: rows of equal bins, in the order of size and item number."""

    def __init__(self, patterns: list[Pattern]):
        dealt, rows, first_bin = Counter(), [], 0
        for pattern, times in patterns:
            offset = 0
            for size, n in pattern:
                rows.append((size, dealt[size], n, first_bin, offset))
                dealt[size] += n * times
                offset += n * size
            first_bin += times
        self.sizes = np.array(sorted(dealt), np.int64)
        counts = np.array([dealt[s] for s in self.sizes.tolist()], np.int64)
        # Items of all smaller sizes come before those of a size.
        self.before = np.cumsum(counts) - counts
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.rank = table[:, 1] + self.before[np.searchsorted(self.sizes, table[:, 0])]
        self.each, self.bin, self.offset = table[:, 2:].T

    def of(self, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bin of each item and its offset there."""
        rank = self.before[np.searchsorted(self.sizes, size)] + number
        row = np.searchsorted(self.rank, rank, side="right") - 1
        number = rank - self.rank[row]
        return self.bin[row] + number // self.each[row], self.offset[row] + number % self.each[row] * size


def place(spark: SparkSession, patterns: list[Pattern], size: str, number: str) -> Column:
    """A struct of ``bin`` and ``offset`` for the item with this ``number``, from 0, among those of its ``size``."""
    shared = spark.sparkContext.broadcast(Places(patterns))

    @F.arrow_udf("struct<bin: bigint, offset: bigint>")
    def find(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        found = shared.value.of(sizes.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([*map(pa.array, found)], ["bin", "offset"])

    return find(size, number)
