"""Rule-based quality filter, run as a short-circuit cascade.

Every text gets the same basic measures. A text that passes the base test
then meets the remaining rules one after another, and the first rule that
rejects it ends its way. The order comes from a sample: each rule's time and
share of rejected texts are measured there, and the rule with the most
rejections per second goes first. The order changes the cost, never the
verdict, because a text is kept only if no rule rejects it.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.common import read

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
LETTER = re.compile(rb"[A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class Measured:
    """A text, its words as UTF-8, and its basic measures."""

    text: str
    words: list[bytes]
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def base_failed(self) -> bool:
        """Under fifty words, or over half of them in repeated three-word windows."""
        return self.n_words < 50 or 100 * self.n_repeat_words > 50 * self.n_words


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0  # covered: the end of the words counted so far
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def measure(text: str | None) -> Measured:
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return Measured(
        text, words, len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words),
    )


# Each rule tells whether it rejects a text that has at least one word.
RULES: dict[str, Callable[[Measured], bool]] = {
    "word_length": lambda m: not 2 <= m.word_chars / m.n_words <= 15,
    "symbols": lambda m: m.n_symbols > 0.1 * m.n_words,
    "exclamations": lambda m: m.text.count("!") > 0.1 * m.n_words,
    "duplicate_lines": lambda m: m.n_dup_lines > 0.3 * (m.text.count("\n") + 1),
    "capitals": lambda m: len(UPPER.findall(m.text)) > 0.3 * m.word_chars,
    "wordless": lambda m: sum(map(bool, map(LETTER.search, m.words))) < 0.7 * m.n_words,
    "one_word": lambda m: max(Counter(m.words).values()) > 0.25 * m.n_words,
}


def cascade_order(documents: DataFrame, sample_rows: int = 1000) -> list[str]:
    """The rules by rejections per second, measured on the first ``sample_rows`` texts Spark returns."""
    # take() reads only as many partitions as it needs; limit() would shuffle rows of every one.
    texts = [measure(row["text"]) for row in documents.select("text").take(sample_rows)]
    texts = [m for m in texts if not m.base_failed]

    def gain(rejects: Callable[[Measured], bool]) -> float:
        began = time.perf_counter()
        rejected = sum(map(rejects, texts))
        return rejected / max(time.perf_counter() - began, 1e-9)

    gains = {name: gain(rule) for name, rule in RULES.items()}
    return sorted(RULES, key=gains.get, reverse=True)


def quality_verdict(text: Column, order: list[str]) -> Column:
    """A struct of the basic measures, ``base_failed`` and ``kept`` for each text.

    A null or empty text has no words: it fails the base test.
    """
    fields = ", ".join(f"{name}: bigint" for name in MEASURES)

    @F.arrow_udf(f"struct<{fields}, base_failed: boolean, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in range(len(MEASURES) + 2)]
        for value in texts:
            m = measure(value.as_py())
            kept = not m.base_failed and not any(RULES[name](m) for name in order)
            for column, v in zip(columns, [*(getattr(m, name) for name in MEASURES), m.base_failed, kept]):
                column.append(v)
        types = [pa.int64()] * len(MEASURES) + [pa.bool_()] * 2
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], [*MEASURES, "base_failed", "kept"]
        )

    return judge.asNondeterministic()(text)


def with_quality(documents: DataFrame, name: str = "quality") -> DataFrame:
    """``documents`` with the verdict on each text in struct column ``name``; every other column is kept."""
    return documents.withColumn(name, quality_verdict(F.col("text"), cascade_order(documents)))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict for every document of ``folder``."""
    return with_quality(read(spark, folder, "documents").select("doc_id", "text"), "q").select("doc_id", "q.*")
