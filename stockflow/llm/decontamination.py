"""Benchmark decontamination: documents that contain passages of test items.

A window is a run of ten consecutive words of an item; a shorter item is one
window. A document word is hit when it lies inside an occurrence of a window.

The search is a set join with a prefix filter. Exact containment of a window
needs all of its words, so its rarest word (by occurrences in the documents)
is prefix enough: only document words equal to one are joined at all. From
the place of that word follow the start and the end of the candidate. They
must lie within the document, and the words between them must equal the
window. All of it happens in one pass over each document, on DataFrame
functions alone, and only true occurrences are shuffled.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.common import bounded_broadcast, frozen, read

WINDOW_WORDS = 10
# Windows joined in one pass over the documents; a larger benchmark takes more passes.
WINDOWS_PER_PASS = 200_000
# ASCII characters that separate words, once A-Z are lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case; none for a null text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, SEPARATORS), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row for each item and window: ``item_id``, ``window`` and its number of words."""
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("w") - window_words, F.lit(0))))
    return (
        items.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
        .select("item_id", "w", starts.alias("start"))
        .select("item_id", F.slice("w", F.col("start") + 1, window_words).alias("window"))
        .withColumn("window_id", F.xxhash64("window"))
    )


def rarest_words(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Each different window with its rarest word (``token``) and that word's place in it."""
    vocabulary = windows.select(F.explode("window").alias("token")).distinct()
    counts = (
        documents.select(F.explode(words(F.col("text"))).alias("token"))
        .join(bounded_broadcast(vocabulary), "token").groupBy("token").count()
    )
    placed = windows.dropDuplicates(["window_id"]).select("window_id", "window", F.posexplode("window").alias("place", "token"))
    return (
        placed.join(counts, "token", "left")
        .groupBy("window_id", "window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token", "place")).alias("rarest"))
        .select("window_id", "window", "rarest.token", "rarest.place")
    )


def benchmark_hits(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Occurrences of item windows, by document.

    Returns a row for each different pair of ``doc_id`` and ``text``, named by
    the id and ``text_hash``: ``copies`` (how many rows have the pair),
    ``n_words``, ``spans`` (start and end of each occurrence, in words,
    sorted) and ``window_ids``. Null and empty texts have no words. An empty
    benchmark gives rows without spans.
    """
    windows = item_windows(items, window_words)
    prefixes = frozen(rarest_words(documents, windows))
    passes = max(1, -(-prefixes.count() // WINDOWS_PER_PASS))
    end_mark = documents.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("window_id"), F.array().cast("array<string>").alias("window"),
        F.lit("").alias("token"), F.lit(0).alias("place"),
    )
    # An empty word closes each document. It meets the end mark in the first
    # pass, so documents without any occurrence are returned too.
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    texts = texts.select("*", F.posexplode(F.array_append("w", "")).alias("at", "token"))
    found = []
    for k in range(passes):
        part = prefixes.filter(F.pmod("window_id", F.lit(passes)) == k)
        side = F.broadcast(part.unionByName(end_mark) if k == 0 else part)
        start = F.col("at") - F.col("place")
        is_end = F.col("token") == ""
        inside = (start >= 0) & (start + F.size("window") <= F.size("w"))
        equal = F.slice("w", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        found.append(
            texts.join(side, "token").filter(is_end | (inside & equal)).select(
                "doc_id", "text_hash", F.when(is_end, F.size("w")).alias("n_words"),
                F.when(~is_end, F.struct(start.alias("start"), (start + F.size("window")).alias("end"))).alias("span"),
                F.when(~is_end, F.col("window_id")).alias("window_id"),
            )
        )
    return (
        reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_hash")
        .agg(F.count("n_words").alias("copies"), F.max("n_words").alias("n_words"),
             F.sort_array(F.collect_set("span")).alias("spans"), F.collect_set("window_id").alias("window_ids"))
    )


def covered_words(spans: Column) -> Column:
    """The number of words inside at least one of the sorted ``spans``."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], state["end"]), F.lit(0))
        return F.struct((state["n"] + new).alias("n"), F.greatest(span["end"], state["end"]).alias("end"))

    return F.aggregate(spans, zero, add, lambda state: state["n"])


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that contain a window of an item; every column is kept."""
    found = frozen(
        benchmark_hits(documents, items).filter(F.size("spans") > 0)
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    )
    same = documents["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(documents["text"]) == found["_hash"])
    return documents.join(bounded_broadcast(found), same, "left_anti")


def benchmark_contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the words hit by benchmark items and a checksum of the items' ids.

    Ids of one item repeated in the benchmark count once. A document listed
    twice is returned twice.
    """
    documents, items = read(spark, folder, "documents"), read(spark, folder, "benchmark")
    by_window = item_windows(items).select("window_id", F.col("item_id").cast("string").alias("item")).distinct()
    hits = benchmark_hits(documents, items).select(
        "doc_id", "text_hash", "copies", F.col("n_words").cast("long").alias("n_words"),
        covered_words(F.col("spans")).cast("long").alias("n_hit"), F.explode_outer("window_ids").alias("window_id"),
    )
    keys = ["doc_id", "text_hash", "copies", "n_words", "n_hit"]
    listed = hits.join(by_window, "window_id", "left").groupBy(*keys).agg(F.sort_array(F.collect_set("item")).alias("items"))
    return listed.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"),
    ).drop("_copy")
