"""Quality classifier: perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of character n-grams.
Characters are taken as they are, so the model grows with the trusted text. It
is never gathered in one place: counts and probabilities are tables sharded by
n-gram, and joins of each order with its contexts and with the order below give
the probabilities.

A model of moderate size is broadcast and documents are scored where they are
read. For a larger one documents are packed into large batches. The distinct
n-grams of each batch, far fewer than its characters, are joined with the
model, and the probabilities found return to the batch. Both ways use the same
probabilities.

A document is kept if its perplexity is not above a high quantile of that of
the trusted documents in its language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.common import bounded_broadcast, frozen, read

ORDER = 5
# Line breaks stand before each text, so its first characters have a context too.
START = "\n" * (ORDER - 1)
CODE_POINTS = 0x110000
# A text is scored as if this many characters of average trusted text followed, so short ones are judged mildly.
PRIOR_CHARACTERS = 100
# Characters whose n-grams are worked on at a time, and those that a batch of documents may reach.
CHUNK_CHARACTERS = 2_000_000
BATCH_CHARACTERS = 32_000_000
# N-grams of a model that is broadcast, at about 12 bytes each.
MOST_SHARED = 3_000_000


def ngram_keys(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the n-gram that starts at each code point."""
    keys = np.zeros(len(points) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + points[i:len(keys) + i]
    return keys


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def chunks(texts: Iterable[pa.Scalar]) -> Iterator[list[str]]:
    """``texts`` in lists of about ``CHUNK_CHARACTERS``; a null text is empty."""
    held, size = [], 0
    for value in texts:
        held.append(value.as_py() or "")
        size += len(held[-1])
        if size >= CHUNK_CHARACTERS:
            yield held
            held, size = [], 0
    if held:
        yield held


def numbered_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the n-gram that ends at each character of ``texts``, its number; then the key and code points of each number."""
    points = code_points("".join(START + t for t in texts))
    lengths = np.column_stack([np.full(len(texts), len(START)), [len(t) for t in texts]]).ravel()
    ends = np.flatnonzero(np.repeat(np.tile([False, True], len(texts)), lengths)) - len(START)
    numbers, keys = pd.factorize(ngram_keys(points)[ends])
    first = ends[np.flatnonzero(np.diff(np.maximum.accumulate(numbers), prepend=-1))] if len(ends) else ends
    return numbers, keys, points[first[:, None] + np.arange(ORDER)]


def as_strings(grams: np.ndarray) -> pa.Array:
    text = grams.astype("<u4").tobytes().decode("utf-32-le")
    return pa.array([text[i:i + ORDER] for i in range(0, len(text), ORDER)], pa.string())


def ngram_counts(texts: DataFrame) -> DataFrame:
    """How often each n-gram of column ``text`` occurs in the rows where ``trains`` is true; 0 if only in others."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> Iterator[pa.RecordBatch]:
            keys, grams, n = map(np.concatenate, zip(*held))
            _, first, places = np.unique(keys, return_index=True, return_inverse=True)
            whole = [as_strings(grams[first]), pa.array(np.bincount(places, n, len(first)).astype(np.int64))]
            for i in range(0, len(first), 50_000):
                yield pa.RecordBatch.from_arrays([column.slice(i, 50_000) for column in whole], ["gram", "n"])

        for batch in batches:
            row = 0
            for texts in chunks(batch["text"]):
                numbers, keys, grams = numbered_ngrams(texts)
                trains = batch["trains"].slice(row, len(texts)).to_numpy(zero_copy_only=False)
                n = np.bincount(numbers, np.repeat(trains, [len(t) for t in texts]), len(keys))
                held.append((keys, grams, n))
                row += len(texts)
                size += len(numbers)
                if size >= BATCH_CHARACTERS:
                    yield from merged()
                    held, size = [], 0
        if held:
            yield from merged()

    return texts.select("text", "trains").mapInArrow(counted, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def perplexities(texts: Iterable[pa.Scalar], known: np.ndarray, logs: np.ndarray, usual: float) -> pa.Array:
    """Perplexity of a character of each text, from the sorted keys of all its n-grams and their log probabilities.

    ``usual`` is the average log probability in trusted text. An empty text has the usual one.
    """
    out = [np.zeros(0)]
    for part in chunks(texts):
        numbers, keys, _ = numbered_ngrams(part)
        sums = np.concatenate([[0.0], np.cumsum(logs[np.searchsorted(known, keys)][numbers], dtype=float)])
        lengths = np.array([len(t) for t in part])
        ends = np.cumsum(lengths)
        total = sums[ends] - sums[ends - lengths]
        out.append(np.exp(-(total + PRIOR_CHARACTERS * usual) / (lengths + PRIOR_CHARACTERS)))
    return pa.array(np.concatenate(out))


def keys_of(grams: pa.ChunkedArray) -> np.ndarray:
    text = "".join(grams.to_pylist())
    return ngram_keys(code_points(text))[::ORDER] if text else np.zeros(0, np.uint64)


def ipc_bytes(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def packed(documents: DataFrame) -> DataFrame:
    """Batches of whole documents: ``batch``, its ``documents`` and its distinct ``grams`` by key, both compressed."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, keys, grams, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            _, first = np.unique(np.concatenate(keys), return_index=True)
            distinct = pa.RecordBatch.from_arrays([as_strings(np.concatenate(grams)[first])], ["gram"])
            return pa.RecordBatch.from_pylist(
                [{"batch": number, "documents": ipc_bytes(held), "grams": ipc_bytes([distinct])}],
                pa.schema([("batch", pa.int64()), ("documents", pa.binary()), ("grams", pa.binary())]),
            )

        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                held.append(part)
                for texts in chunks(part["text"]):
                    _, new_keys, new_grams = numbered_ngrams(texts)
                    keys.append(new_keys)
                    grams.append(new_grams)
                    size += sum(map(len, texts))
                if size >= BATCH_CHARACTERS:
                    yield row()
                    number += 1
                    held, keys, grams, size = [], [], [], 0
        if held:
            yield row()

    return documents.mapInArrow(pack, "batch long, documents binary, grams binary")


def batch_ngrams(batches: DataFrame) -> DataFrame:
    """The distinct n-grams of each packed batch, with their place in it."""
    def unpack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for number, grams in zip(batch["batch"], batch["grams"]):
                found = pa.ipc.open_stream(grams.as_py()).read_all()["gram"].combine_chunks()
                places = pa.array(np.arange(len(found), dtype=np.int32))
                whole = pa.RecordBatch.from_arrays([pa.repeat(number, len(found)), places, found], ["batch", "place", "gram"])
                yield from (whole.slice(i, 50_000) for i in range(0, len(whole), 50_000))

    return batches.select("batch", "grams").mapInArrow(unpack, "batch long, place int, gram string")


def probabilities(counts: DataFrame) -> DataFrame:
    """``counts`` with the probability ``p`` of the last character of each n-gram after the others.

    ``counts`` is frozen and has each n-gram once; those that trusted text lacks have ``n`` 0.
    """
    orders = [counts]
    for _ in range(ORDER - 1):
        # Below the highest order, an n-gram counts once for each different character before it.
        shorter = orders[0].groupBy(F.expr("substring(gram, 2)").alias("gram"))
        orders.insert(0, frozen(shorter.agg(F.sum((F.col("n") > 0).cast("long")).alias("n"))))
    lower = None
    for order, grams in enumerate(orders, 1):
        seen = grams.agg(*[F.sum((F.col("n") == k).cast("long")).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
        n1, n2, n3, n4 = [max(1, x or 0) for x in seen]
        y = n1 / (n1 + 2 * n2)
        discounts = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        n = F.col("n")
        discount = F.when(n == 0, 0.0).when(n == 1, discounts[0]).when(n == 2, discounts[1]).otherwise(discounts[2])
        keyed = grams.withColumn("context", F.substring("gram", 1, order - 1)).withColumn("cut", discount)
        contexts = keyed.filter("n > 0").groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("left"))
        # All single characters share the empty context.
        direct = keyed.join(F.broadcast(contexts) if order == 1 else contexts, "context", "left")
        if lower is None:
            direct = direct.withColumn("below", F.lit(1 / CODE_POINTS))
        else:
            direct = direct.withColumn("suffix", F.expr("substring(gram, 2)")).join(lower, "suffix")
        p = F.coalesce((n - F.col("cut")) / F.col("total"), F.lit(0.0)) + F.coalesce("left", F.lit(1.0)) * F.col("below")
        known = direct.select("gram", "n", p.alias("p"))
        lower = known.select(F.col("gram").alias("suffix"), F.col("p").alias("below"))
    return known


def shared_perplexity(spark: SparkSession, text: Column, known: np.ndarray, logs: np.ndarray, usual: float) -> Column:
    """Perplexity of ``text`` by a model that is broadcast."""
    shared = spark.sparkContext.broadcast((known, logs))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return perplexities(texts, *shared.value, usual)

    return score.asNondeterministic()(text)


def joined_perplexity(documents: DataFrame, model: DataFrame, usual: float) -> DataFrame:
    """``documents`` with their ``perplexity`` by a model that is joined."""
    batches = frozen(packed(documents))
    found = batch_ngrams(batches).join(model, "gram").select("batch", "place", F.log("p").cast("float").alias("log"))

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        logs = np.zeros(len(found), np.float32)
        logs[found["place"].to_numpy()] = found["log"].to_numpy()
        known = keys_of(pa.ipc.open_stream(rows["grams"][0].as_py()).read_all()["gram"])
        table = pa.ipc.open_stream(rows["documents"][0].as_py()).read_all()
        return table.append_column("perplexity", perplexities(table["text"], known, logs, usual))

    schema = documents.withColumn("perplexity", F.lit(None).cast("double")).schema
    return batches.groupBy("batch").cogroup(found.groupBy("batch")).applyInArrow(score, schema)


def classify_quality(documents: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, least: int = 100,
                     most_shared: int = MOST_SHARED) -> DataFrame:
    """``documents`` with ``perplexity``, the ``threshold`` of their language, and ``kept``.

    ``trusted_ids`` names the trusted documents by ``doc_id``. Four in five train
    the model, the others set the thresholds. A language with fewer than
    ``least`` of these, or null, gets the threshold of all. Without trusted
    text every document is kept. A model of more than ``most_shared`` n-grams is
    joined, not broadcast.
    """
    ids = trusted_ids.select("doc_id").filter("doc_id is not null").distinct()
    ids = bounded_broadcast(ids.withColumn("_trusted", F.lit(True)))
    # The thresholds come from trusted documents that the model has not seen.
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    marked = documents.select("doc_id", "text").join(ids, "doc_id", "left")
    counts = frozen(ngram_counts(marked.select("text", (F.col("_trusted").isNotNull() & ~unseen).alias("trains"))))
    size, trained = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not trained:
        return documents.select("*", F.lit(None).cast("double").alias("perplexity"), F.lit(None).cast("double").alias("threshold"), F.lit(True).alias("kept"))
    model = probabilities(counts)
    if size <= most_shared:
        table = model.toArrow()
        keys, logs = keys_of(table["gram"]), np.log(table["p"].to_numpy()).astype(np.float32)
        usual = float(np.average(logs, weights=table["n"].to_numpy()))
        order = np.argsort(keys)
        keys, logs = keys[order], logs[order]
    else:
        model = frozen(model)
        usual = model.agg(F.sum(F.col("n") * F.log("p")) / F.sum("n")).first()[0]

    def with_perplexity(texts: DataFrame) -> DataFrame:
        if size <= most_shared:
            return texts.withColumn("perplexity", shared_perplexity(texts.sparkSession, F.col("text"), keys, logs, usual))
        return joined_perplexity(texts, model, usual)

    held_out = documents.select("doc_id", "text", "lang").filter(unseen).join(ids, "doc_id").select("lang", "text")
    scored = frozen(with_perplexity(held_out).select("lang", F.col("perplexity").alias("p")))
    limit = F.percentile_approx("p", quantile, 10_000)
    everywhere = scored.agg(F.coalesce(limit, F.lit(float("inf")))).first()[0]
    by_language = scored.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), limit.alias("threshold")).filter(F.col("n") >= least)
    thresholds = by_language.select(F.col("lang").alias("_lang"), "threshold")
    judged = with_perplexity(documents)
    judged = judged.join(bounded_broadcast(thresholds), judged["lang"] == thresholds["_lang"], "left").drop("_lang")
    return judged.withColumn("threshold", F.coalesce("threshold", F.lit(everywhere))).withColumn("kept", F.col("perplexity") <= F.col("threshold"))


def quality_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``folder`` by a model of those labelled as good."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    good = read(spark, folder, "labels").filter("quality = 1")
    return classify_quality(documents, good).drop("text")
