"""The corpus pipeline end to end, over a table with nulls and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    kept = packed.select("doc_id").distinct()
    assert 0 < kept.count() < documents.count()
    # What the first two stages reject by themselves never comes back.
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.keep_quality):
        assert kept.join(stage(spark, documents, odd), "doc_id", "left_anti").isEmpty()
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.filter("n > 1024 OR n != end").isEmpty()
