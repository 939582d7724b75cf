"""Bin packing against a version that places one item at a time, and what is built on it."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stockflow.llm import bins, packing, sharding


def one_by_one(sizes: list[int], capacity: int) -> list[list[int]]:
    found: list[list[int]] = []
    for size in sorted(sizes, reverse=True):
        fitting = [b for b in found if sum(b) + size <= capacity]
        if fitting:
            max(fitting, key=sum).append(size)
        else:
            found.append([size])
    return found


def test_best_fit_equals_placing_items_one_by_one():
    rng = random.Random(5)
    for _ in range(300):
        capacity = rng.randint(5, 60)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(0, 80))]
        patterns = bins.best_fit(sorted(Counter(sizes).items(), reverse=True), capacity)
        # Which of several equally full bins takes an item is left open, so the fills are compared.
        fills, packed = [], Counter()
        for pattern, times in patterns:
            fills += [sum(size * n for size, n in pattern)] * times
            for size, n in pattern:
                packed[size] += n * times
        assert sorted(fills) == sorted(map(sum, one_by_one(sizes, capacity)))
        assert packed == Counter(sizes)


def test_every_item_gets_its_own_place():
    sizes = [7] * 9 + [4] * 11 + [1] * 5
    places = bins.Places(bins.best_fit(sorted(Counter(sizes).items(), reverse=True), 12))
    number = np.concatenate([np.arange(9), np.arange(11), np.arange(5)])
    taken = [(b, o + i) for b, o, s in zip(*places.of(np.array(sizes), number), sizes) for i in range(s)]
    assert len(set(taken)) == sum(sizes) and max(at for _, at in taken) < 12


def test_the_program_places_nearly_all_pieces():
    rng = np.random.default_rng(3)
    for total in (2_000, 20_000, 1_000_000):
        counts = np.bincount(np.minimum(rng.lognormal(5, 1, total).astype(int) + 1, 256), minlength=257)
        patterns, by_best_fit = packing.solve_patterns(counts)
        assert by_best_fit <= total / 10
        packed = np.zeros(257, int)
        for pattern, times in patterns:
            assert sum(size * n for size, n in pattern) <= 256
            for size, n in pattern:
                packed[size] += n * times
        assert (packed == counts).all()
        bound = (counts * np.arange(257)).sum() / 256
        assert sum(times for _, times in patterns) <= 1.01 * bound + 2


def test_shards_of_a_fixed_capacity(spark):
    rng = random.Random(8)
    texts = ["x" * rng.randint(0, 300) + str(i % 150) for i in range(400)] + ["y" * 1500, None, "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = sharding.shard_documents(table, capacity=1000)
    found = [r.n for r in placed.groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    groups = Counter()
    for t in texts:
        groups[t or ""] += len(t or "") + 1
    expected = one_by_one([n for n in groups.values() if n <= 1000], 1000)
    assert sorted(found) == sorted([*map(sum, expected), *(n for n in groups.values() if n > 1000)])
