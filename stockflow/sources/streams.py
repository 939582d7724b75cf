"""Raw tables read as streams of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow import schemas
from stockflow.sources.tables import table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of new files, with its declared schema.

    A table stored as a folder is watched as is; a table stored as a single
    file is watched through its parent folder, filtered to that file name.
    """
    path = table_path(source, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source.rstrip("/"))
    return reader.parquet(path)
