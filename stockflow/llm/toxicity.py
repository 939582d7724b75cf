"""Toxicity scores from compression distances.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A word that the toxic dictionary shortens much more than the ordinary one is
evidence of toxic language. The two strongest windows of a text, with its
length, go through a calibrated logistic curve to a score from 0 to 1.

A window is one word. Windows are encoded with four bytes a character, so a
character that must be spelled out costs four bytes while a match in a
dictionary costs the same as ever: this keeps short words apart. Equal words
are compressed once per worker, not once per occurrence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.common import fit_logistic, read

# A longer run of letters is cut into windows of this many characters.
WINDOW = re.compile(r"\w{1,48}")
# Windows whose margins a worker keeps before it starts afresh.
CACHED_WINDOWS = 400_000
# Bytes saved by the ordinary dictionary count less than those of the toxic
# one, so a window has to be nearly all toxic vocabulary to stand out.
TOXIC_BYTE_COST = 1.7
NO_WINDOW = -20.0
# A missed toxic text costs as much as this many ordinary texts called toxic.
MISS_COST = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibration of [best, second margin, log length, 1]."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _encode(window: str) -> bytes:
    return f" {window} ".encode("utf-32-le", "replace")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=19, chain_log=18, hash_log=17, search_log=6, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_BTLAZY2, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_dict_id=0, write_checksum=0,
    )
    content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=params)


class Margins:
    """How much better the toxic dictionary compresses each window, remembered by window."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.known: dict[str, float] = {}

    def of(self, windows: list[str]) -> list[float]:
        known = self.known
        if len(known) > CACHED_WINDOWS:
            known.clear()
        for w in set(windows).difference(known):
            data = _encode(w)
            known[w] = len(self.ordinary.compress(data)) - TOXIC_BYTE_COST * len(self.toxic.compress(data))
        return [known[w] for w in windows]

    def features(self, text: str | None) -> tuple[float, float, float]:
        found = sorted(self.of(WINDOW.findall((text or "").lower())))
        best = ([NO_WINDOW, NO_WINDOW] + found)[-2:]
        return best[1], best[0], float(np.log1p(len(found)))


def _features(texts: pa.Array, margins: Margins) -> np.ndarray:
    return np.array([margins.features(t.as_py()) for t in texts], dtype=float).reshape(-1, 3)


def sample_by_class(labels: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled ids of each class, with the weight of one of them.

    Ids are taken in the order of a hash. Ids that are null or labelled both
    ways are left out.
    """
    clear = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most"))
        .filter(F.col("toxic") == F.col("_most")).drop("_most")
    )
    sides = []
    for value in (0, 1):
        side = clear.filter(F.col("toxic") == value)
        share = side.agg(F.greatest(F.lit(1.0), F.count(F.lit(1)) / per_class).alias("weight"))
        sides.append(side.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).crossJoin(F.broadcast(share)))
    return sides[0].unionByName(sides[1])


def copy_signature(text: Column) -> Column:
    """The four smallest checksums of three-word runs, which only copies with few changes share."""
    @F.arrow_udf("array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            if not value.is_valid:
                out.append(None)
                continue
            words = value.as_py().lower().split()
            runs = {zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))}
            out.append(sorted(runs)[:4])
        return pa.array(out, pa.list_(pa.int64()))

    return sign(text)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window with the one before it, once per batch and class."""
    for batch in batches:
        seen = set()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            windows = WINDOW.findall((text or "").lower())
            seen.update(zip([""] + windows, windows, [toxic] * len(windows)))
        if seen:
            before, window, toxic = map(list, zip(*seen))
            yield pa.RecordBatch.from_arrays(
                [pa.array(before), pa.array(window), pa.array(toxic, pa.int32())], ["before", "window", "toxic"]
            )


def train_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 6000,
                   toxic_windows: int = 3000, ordinary_windows: int = 12000) -> ToxicityModel | None:
    """Train both dictionaries and the calibration from a bounded labelled sample.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); at most ``per_class``
    documents of each class are read. One half of the sample gives the
    dictionaries, the other half the calibration. Windows are counted by the
    number of different words before them, so a passage repeated in many
    copies counts once. Returns None when a class has no documents.
    """
    chosen = F.broadcast(sample_by_class(labels, per_class))
    texts = (
        documents.select("doc_id", "text").join(chosen, "doc_id")
        .withColumn("_sign", copy_signature(F.col("text")))
        # One of several copies is enough.
        .groupBy("_sign", "toxic")
        .agg(F.min_by("text", "doc_id").alias("text"), F.sum("weight").alias("weight"))
        .withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))
        .persist()
    )
    try:
        counts = (
            texts.filter("half = 0").select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(_contexts, "before string, window string, toxic int").distinct()
            .groupBy("window").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
        )
        totals = counts.agg(F.sum("t").alias("all_t"), F.sum("o").alias("all_o"))
        contrast = F.log((F.col("t") + 0.5) / (F.col("all_t") + 1)) - F.log((F.col("o") + 0.5) / (F.col("all_o") + 1))
        scored = counts.crossJoin(F.broadcast(totals)).withColumn("contrast", contrast)
        # The end of a dictionary is the cheapest to refer to: the most useful windows come last.
        toxic = (
            scored.filter("t >= 3 and contrast > 2.5").orderBy(F.desc("contrast"), "window")
            .limit(toxic_windows).select("window").collect()
        )
        ordinary = scored.filter("contrast < 1").orderBy(F.desc("o"), "window").limit(ordinary_windows).select("window").collect()
        contents = [b"".join(_encode(r.window) for r in reversed(rows)) for rows in (toxic, ordinary)]
        if min(map(len, contents)) < 8:
            return None

        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            margins = Margins(*contents)
            for batch in batches:
                x = _features(batch["text"], margins)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, x.T), batch["toxic"], batch["weight"]], ["best", "second", "length", "toxic", "weight"]
                )

        rows = (
            texts.filter("half = 1").select("text", F.col("toxic").cast("int").alias("toxic"), "weight")
            .mapInArrow(measured, "best double, second double, length double, toxic int, weight double").toPandas()
        )
    finally:
        texts.unpersist()
    if rows["toxic"].nunique() < 2:
        return None
    cost = rows["weight"].where(rows["toxic"] == 0, MISS_COST * rows["weight"])
    weights = fit_logistic(rows[["best", "second", "length"]].to_numpy(), rows["toxic"].to_numpy(), cost.to_numpy())
    return ToxicityModel(*contents, tuple(map(float, weights)))


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel | None) -> Column:
    """The probability that ``text`` is toxic; a null or empty text is scored as a text without words.

    Without a model (no labelled examples of both classes) every score is 0.
    """
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast((model.toxic, model.ordinary, model.weights))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        toxic, ordinary, weights = shared.value
        margins, weights = Margins(toxic, ordinary), np.array(weights)
        for texts in batches:
            z = _features(texts, margins) @ weights[:-1] + weights[-1]
            yield pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score.asNondeterministic()(text)


def with_toxicity(documents: DataFrame, labels: DataFrame, name: str = "toxicity") -> DataFrame:
    """``documents`` with the score of each text in column ``name``; every other column is kept."""
    model = train_toxicity(documents, labels)
    return documents.withColumn(name, toxicity_score(documents.sparkSession, F.col("text"), model))


def training_fold(labels: DataFrame) -> DataFrame:
    """The labelled rows that may be learned from; one in five is held out by a checksum of its id."""
    return labels.filter(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder`` with a model trained on its labelled training fold."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scored = with_toxicity(documents.select("doc_id", "text"), training_fold(labels), "score")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
