"""Packing of tokenised documents into training sequences of a fixed length.

Every document is tokenised and closed by an end token. Only a document longer
than a sequence is cut, and its pieces go into as few sequences as possible.

How pieces combine is decided on the histogram of their lengths alone, which
has one entry per length whatever the size of the corpus. The configuration
linear program (choose patterns of lengths that fit a sequence, cover every
piece, use few sequences) is solved by multiplicative weights: each round
prices the lengths, finds the best patterns by knapsack dynamic programming
and lowers the price of what they cover. The solution is rounded by largest
remainders and solved again for the rest; the last few pieces of each length
are packed best fit. Pieces are then dealt to patterns by their number within
their length, on the executors.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm.bins import Pattern, best_fit, place
from stockflow.llm.common import frozen, number_within, read, tokenizer_folder

# The split of text into pre-tokens that byte-level BPE vocabularies of this kind use.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level BPE vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for the JSON text of a byte-level BPE tokenizer file.

    It gives the same ids as the file's own library, several times faster.
    Strings of special tokens inside a text become those tokens.
    """
    described = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    byte_of = byte_characters()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(vocabulary: str) -> Callable[[str | None], np.ndarray]:
    """A function that gives the token ids of any text; a null text has none."""
    fast = encoding(vocabulary)
    library = cache(lambda: Tokenizer.from_str(vocabulary))

    def encode(text: str | None) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            # The fast encoder gives up on runs of about a million white-space characters.
            return np.array(library().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    Pieces of a document that is cut are full, except the first, which takes
    the rest. A null text is empty and has only the end token.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = np.append(encode(text.as_py()), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(ids[a:b].tobytes()))
            long = pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, long)), pa.array(pieces, pa.int32()), pa.array(starts, long),
                 pa.array(lengths, long), pa.array(sums, long)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_patterns(prices: np.ndarray, sizes: np.ndarray, capacity: int, slack: float) -> list[tuple]:
    """For each of ``sizes``, the most valuable multiset that holds it and fits ``capacity``.

    One unbounded knapsack gives them all. Those worth less than 1 - ``slack``
    of the best are left out.
    """
    value, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    worth = prices[sizes]
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if fit := fitting[room]:
            totals = worth[:fit] + value[room - sizes[:fit]]
            best = totals.argmax()
            if totals[best] > value[room]:
                value[room], chosen[room] = totals[best], sizes[best]
    patterns = {}
    for size in sizes[worth + value[capacity - sizes] >= (1 - slack) * value[capacity]][::-1].tolist():
        pattern, room = Counter([size]), capacity - size
        while room:
            pattern[int(chosen[room])] += 1
            room -= max(1, int(chosen[room]))
        del pattern[0]
        patterns[tuple(sorted(pattern.items(), reverse=True))] = None
    return list(patterns)


def fractional_patterns(counts: np.ndarray, rounds: int, step: float, slack: float, sharpness: float) -> Counter:
    """How many sequences follow each pattern in a fractional solution of the configuration linear program.

    A length starts at a price equal to itself, which is the optimal dual if
    nothing is wasted, and gets cheaper as it is covered. A round covers at
    most the share ``step`` of any length. No length is used beyond its pieces.
    """
    capacity = len(counts) - 1
    sizes = np.flatnonzero(counts)
    covered, uses = np.zeros(capacity + 1), Counter()
    for _ in range(rounds):
        share = covered[sizes] / counts[sizes]
        prices = np.zeros(capacity + 1)
        prices[sizes] = sizes * np.exp(-sharpness * (share - share.min()))
        free = step * counts
        for pattern in best_patterns(prices, sizes, capacity, slack):
            amount = min(free[size] / n for size, n in pattern)
            if amount > 0:
                uses[pattern] += amount
                for size, n in pattern:
                    free[size] -= n * amount
                    covered[size] += n * amount
    return Counter({p: amount / max(1, *(covered[size] / counts[size] for size, _ in p)) for p, amount in uses.items()})


def solve_patterns(counts: np.ndarray, rounds: int = 20, step: float = 0.1, slack: float = 0.05,
                   sharpness: float = 0.3) -> tuple[list[Pattern], int]:
    """Patterns with the number of sequences that follow each, and how many pieces best fit had to place.

    ``counts[l]`` is the number of pieces of length ``l``, and the last index
    is the capacity. The patterns hold exactly these pieces. A solution is
    rounded down; then patterns get one more sequence in the order of their
    remainders, while pieces last. The program is solved again for the pieces
    left, until about two of each length remain or it places hardly any more.
    """
    left, chosen = counts.copy(), []
    while left.sum() > 2 * np.count_nonzero(left):
        uses, before = fractional_patterns(left, rounds, step, slack, sharpness), left.sum()
        more = sorted(uses, key=lambda p: -(uses[p] % 1))
        for pattern, wanted in [*((p, int(amount)) for p, amount in uses.items()), *((p, 1) for p in more)]:
            times = min([wanted, *(int(left[size]) // n for size, n in pattern)])
            if times:
                chosen.append((pattern, times))
                for size, n in pattern:
                    left[size] -= n * times
        if left.sum() > 0.98 * before:
            break
    rest = [(size, int(left[size])) for size in np.flatnonzero(left)[::-1].tolist()]
    return chosen + best_fit(rest, len(counts) - 1), int(left.sum())


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every token of ``documents`` in a sequence of at most ``capacity`` tokens.

    Returns a row for each piece: the columns of ``token_pieces``, with
    ``sequence_id`` and ``offset``, the place of its first token there. The
    pieces of a sequence follow each other without gaps. A repeated row is
    packed as often as it is listed; an empty table gives no rows.
    """
    pieces = frozen(token_pieces(documents, tokenizer, capacity, end_id))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length up to the capacity
        counts[row["length"]] = row["count"]
    patterns, _ = solve_patterns(counts)
    numbered = number_within(pieces, "length", "_number")
    placed = numbered.withColumn("_place", place(documents.sparkSession, patterns, "length", "_number"))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.col("_place.bin").alias("sequence_id"), "_place.offset"
    )


def training_sequences(documents: DataFrame, packed: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """The token ids of each packed sequence: ``sequence_id`` and ``ids``. Needs unique ``doc_id``."""
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value)
        for batch in batches:
            parts = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                ids = [*encode(text).tolist(), end_id]
                parts += [(s["sequence_id"], s["offset"], ids[s["start"]:s["start"] + s["length"]]) for s in spans]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("sequence_id", "offset", "ids"), p)) for p in parts],
                pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32()))]),
            )

    spans = packed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("spans"))
    cut = documents.select("doc_id", "text").join(spans, "doc_id").mapInArrow(tokens, "sequence_id long, offset long, ids array<int>")
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return cut.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))


def packing_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents of ``folder`` into sequences of at most 1024 tokens."""
    return pack_documents(read(spark, folder, "documents"), f"{tokenizer_folder(tokenizers)}/byte_bpe_50k.json")
