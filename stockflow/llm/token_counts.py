"""Token counts of whole texts, equal to those of the tokenizer's own library.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each by
itself, so a text's count is the sum over its pre-tokens. Their lengths come
from two tiers: a broadcast table of frequent pre-tokens, and for the rest the
library, asked once per worker and remembered. Pre-tokens are never shuffled.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm.common import read, tokenizer_folder
from stockflow.llm.packing import PRE_TOKENS

# Scripts whose letters, digits and spaces every Unicode version classes alike.
# A text with other characters is counted by the library as a whole.
UNSETTLED = r"[^\x00-ԯ֐-ۿऀ-ॿ฀-๿Ḁ-⁯₠-₿←-⏿─-➿　-ヿ一-鿯가-힣＀-￯]"
# Lengths that a worker remembers before it starts afresh.
REMEMBERED = 500_000


def frequent_lengths(documents: DataFrame, tokenizer: Tokenizer, sample_rows: int, entries: int) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in the first ``sample_rows`` texts Spark returns.

    The table only saves time: a pre-token outside it is counted all the same.
    """
    split = regex.compile(PRE_TOKENS).findall
    found = Counter()
    # take() reads only as many partitions as it needs; limit() would shuffle rows of every one.
    for row in documents.select("text").take(sample_rows):
        found.update(split(row["text"] or ""))
    words = [w for w, _ in found.most_common(entries) if len(w) <= 64]
    return dict(zip(words, (len(e.ids) for e in tokenizer.encode_batch(words, add_special_tokens=False))))


def token_count(documents: DataFrame, text: Column, tokenizer_file: str, sample_rows: int = 4000, entries: int = 50_000) -> Column:
    """The number of tokens of ``text``, without added begin or end tokens; 0 for a null or empty text.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library.
    Strings of special tokens inside a text count as one token each.
    """
    described = Path(tokenizer_file).read_text(encoding="utf-8")
    special = [t["content"] for t in json.loads(described)["added_tokens"]]
    table = frequent_lengths(documents, Tokenizer.from_str(described), sample_rows, entries)
    shared = documents.sparkSession.sparkContext.broadcast((described, table))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        described, frequent = shared.value
        library = Tokenizer.from_str(described)
        split, whole = regex.compile(PRE_TOKENS).findall, regex.compile("|".join([UNSETTLED, *map(regex.escape, special)])).search
        known: dict[str, int] = {}

        def of(text: str | None) -> int:
            if not text:
                return 0
            if whole(text):
                return len(library.encode(text, add_special_tokens=False).ids)
            words = split(text)
            lengths = list(map(frequent.get, words))
            if None not in lengths:
                return sum(lengths)
            rare = [w for w, n in zip(words, lengths) if n is None]
            if len(known) > REMEMBERED:
                known.clear()
            new = [w for w in set(rare) if w not in known]
            known.update(zip(new, (len(e.ids) for e in library.encode_batch(new, add_special_tokens=False))))
            return sum(filter(None, lengths)) + sum(map(known.__getitem__, rare))

        for texts in batches:
            yield pa.array([of(t.as_py()) for t in texts], pa.int64())

    return count.asNondeterministic()(text)


def token_counts_job(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Size and token count of every document of ``folder``, and whether it exceeds ``limit`` tokens."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    n_tokens = token_count(documents, F.col("text"), f"{tokenizer_folder(tokenizers)}/byte_bpe_50k.json")
    return documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
