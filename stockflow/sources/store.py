"""Persisting results as scoped snapshots.

Snapshots are partitioned with the run's scope first (for example the plan
date, then the organisation). A rerun overwrites exactly the scope folder, so
partitions that vanished from the new result disappear too, and other dates
are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _path_value(value) -> str:
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def scope_path(target: str, scope: dict) -> str:
    return target.rstrip("/") + "".join(f"/{k}={_path_value(v)}" for k, v in scope.items())


def write_snapshot(df: DataFrame, target: str, scope: dict, partition_by: list[str] = ()) -> str:
    """Replace the ``scope`` folder of a partitioned snapshot table with ``df``.

    ``scope`` maps the leading partition columns to this run's values; the
    remaining ``partition_by`` columns partition the data inside it.
    """
    path = scope_path(target, scope)
    data = df.drop(*scope.keys())
    if partition_by:
        # One shuffle on the partition columns gives each folder files of the
        # advisory size rather than a small file from every task.
        data = data.hint("rebalance", *partition_by)
    # Static: partitions of an earlier run that this one no longer has must go.
    writer = data.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, target: str, column: str) -> None:
    """Replace those partitions of the table at ``target`` that ``df`` has rows for; the others stay."""
    writer = df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(target)


def snapshot_schema(df: DataFrame, partition_types: dict[str, T.DataType]) -> T.StructType:
    """Schema for reading a snapshot back with partition columns typed as declared."""
    fields = [f for f in df.schema.fields if f.name not in partition_types]
    fields += [T.StructField(name, dtype, True) for name, dtype in partition_types.items()]
    return T.StructType(fields)


def read_snapshot(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its own file system; any error in finding out is raised."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def read_if_exists(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``target``, or None if there is none yet; a table that can't be read is an error."""
    return spark.read.schema(schema).parquet(target) if path_exists(spark, target) else None
