"""Prepare a corpus for training: filter, remove near duplicates, decontaminate and pack.

Each stage takes the documents that the one before it kept. ``run`` applies
all of them and stores what each returns; a scheduler can also run the
``STAGES`` one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm.common import read, stored, tokenizer_folder
from stockflow.llm.decontamination import drop_contaminated
from stockflow.llm.packing import pack_documents
from stockflow.llm.quality_rules import with_quality
from stockflow.llm.similar_texts import one_of_each_group
from stockflow.llm.toxicity import with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half. Learns from all labelled documents."""
    scored = with_toxicity(docs, read(spark, sf_dir, "labels"), "_toxicity")
    return scored.filter("_toxicity < 0.5").drop("_toxicity")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return with_quality(docs, "_quality").filter("_quality.kept").drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80 % alike)."""
    return one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no passage of a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024."""
    return pack_documents(docs, f"{tokenizer_folder()}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    Each result is written below the shared folder and read back, so no stage
    computes the earlier ones again.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
