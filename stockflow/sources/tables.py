"""Reading the raw tables.

A source is a folder holding one Parquet file (or folder) per table, named
``<table>.parquet``. Tables are read with their declared schemas so that
column pruning and filter push-down reach the Parquet scan.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow import schemas


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def stored_columns(spark: SparkSession, path: str) -> dict[str, T.DataType]:
    """Names and types of the columns of a Parquet table, from the footer of its first file.

    The footer is read where this is called. Asking Spark to infer a schema
    would start a job for every table.
    """
    # Full class names: each package step of jvm.org.apache... would be a call of its own.
    java, conf = partial(getattr, spark._jvm), spark._jsc.hadoopConfiguration()
    found = java("org.apache.hadoop.fs.Path")(path)
    fs = found.getFileSystem(conf)
    if fs.getFileStatus(found).isDirectory():
        files = [f.getPath() for f in fs.listStatus(found) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
        if not files:
            raise ValueError(f"no data files in {path}")
        found = min(files, key=lambda f: f.getName())
    file = java("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(found, conf)
    reader = java("org.apache.parquet.hadoop.ParquetFileReader").open(file)
    try:
        message = reader.getFooter().getFileMetaData().getSchema()
    finally:
        reader.close()
    settings = spark._jsparkSession.sessionState().conf()
    converter = java("org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter")
    types = converter(settings).convert(message)
    return {f.name: f.dataType for f in T.StructType.fromJson(json.loads(types.json()))}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema; missing columns and other types are an error."""
    path = table_path(source, name)
    found = stored_columns(spark, path)
    wrong = [
        f"{f.name}: {found[f.name].simpleString() if f.name in found else 'missing'}, not {f.dataType.simpleString()}"
        for f in schemas.TABLES[name] if found.get(f.name) != f.dataType
    ]
    if wrong:
        raise ValueError(f"table {name} has other columns than declared: {'; '.join(wrong)}")
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


class Tables:
    """Lazy access to the raw tables of one source folder.

    ``tables.movement`` reads the movement table on first use; nothing is
    scanned until a query that uses it runs.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def active_warehouses(warehouse: DataFrame) -> DataFrame:
    """Approved (doc_status 'C') and enabled (forbid_status 'A') warehouses.

    The statuses must match exactly: null, lower case or padded values fail.
    All ten master columns pass through unchanged.
    """
    return warehouse.filter((F.col("doc_status") == "C") & (F.col("forbid_status") == "A")).select(
        "warehouse_id",
        "master_id",
        "warehouse_code",
        "org_id",
        "doc_status",
        "forbid_status",
        "creator_id",
        "created_at",
        "modifier_id",
        "modified_at",
    )


def warehouse_names(warehouse_name: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Every localised name row, unfiltered, with the warehouse's code and status.

    Names naming an unknown warehouse stay, with null code and null
    ``is_active``; names are passed through exactly as stored.
    """
    known = warehouse.select(
        "warehouse_id",
        "warehouse_code",
        ((F.col("doc_status") == "C") & (F.col("forbid_status") == "A")).alias("is_active"),
    )
    # Known warehouses get a definite flag; only unknown ones stay null after the join.
    known = known.withColumn("is_active", F.coalesce("is_active", F.lit(False)))
    return warehouse_name.join(known, "warehouse_id", "left").select(
        "warehouse_id", "locale", "warehouse_name", "warehouse_code", "is_active"
    )


def load_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read every raw table and register it as a temporary view.

    Besides one view per table, ``active_warehouse`` holds the approved and
    enabled warehouses and ``warehouse_name_all`` every name row with its
    warehouse code. Users then query them with ``spark.sql(q, args=...)``.
    """
    tables = Tables(spark, source)
    views = {name: tables[name] for name in schemas.TABLES}
    views["active_warehouse"] = active_warehouses(tables.warehouse)
    views["warehouse_name_all"] = warehouse_names(tables.warehouse_name, tables.warehouse)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def view_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Load every table as a view and report each view's row and column count.

    One aggregate per view, all in one union, so the report reads every table
    once and scales with them.
    """
    views = load_tables(spark, source)
    parts = [
        spark.table(name)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("view_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in views.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
