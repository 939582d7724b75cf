"""The URL model on host names that it has not been trained on."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockflow.llm import url_filter


def test_unseen_names_of_blocked_sites_score_higher(spark):
    names = url_filter.BLOCKED_NAMES + url_filter.ALLOWED_NAMES
    unseen = names[::4]
    known = [(u, y) for u, y in url_filter.seed_urls() if not any(f"/{n}." in u or f".{n}." in u for n in unseen)]
    assert len(known) == 4 * (len(names) - len(unseen))
    weights = url_filter.train_urls(spark.createDataFrame(known, "url string, blocked int"))
    table = spark.createDataFrame([(f"www.{n}.example.com", "/en/7") for n in unseen], "host string, path string")
    score = url_filter.block_probability(spark, F.col("host"), F.col("path"), weights)
    scores = [r.s for r in table.select(score.alias("s")).collect()]
    bad = [s for n, s in zip(unseen, scores) if n in url_filter.BLOCKED_NAMES]
    good = [s for n, s in zip(unseen, scores) if n in url_filter.ALLOWED_NAMES]
    ranked = sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / (len(bad) * len(good))
    assert ranked > 0.75
    assert sum(s >= 0.5 for s in good) <= 0.1 * len(good)
