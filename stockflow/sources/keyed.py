"""Keyed tables whose updates rewrite only the parts that they touch.

Rows are dealt to a fixed number of parts by the hash of their key. An update
reads the parts into which its keys fall, resolves their old and new rows and
writes them anew; all other parts stay as they are. Every part has two places,
and an update writes to the one that is not in use. A small state file then
names the place of each part. A run that dies before that leaves the earlier
table in force, and a part never takes more room than two copies.

A reader that is still busy when the same part has been updated twice finds
files replaced and must read again. One writer at a time may update a table.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parts of a new table. A table of terabytes wants more, so that a part stays small.
PARTS = 32
PART, PLACE, LIVE = "key_part", "key_place", "_live"


def _states(spark: SparkSession, path: str) -> list[tuple[int, object]]:
    """Number and value of the readable state files, at most two; the newest comes last."""
    jvm, found = spark._jvm, []
    for i in (0, 1):
        file = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_state/{i}.json")
        fs = file.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(file):
            stream = fs.open(file)
            try:
                text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            try:
                found.append(tuple(json.loads(text)))
            except ValueError:
                continue  # cut off by a crash: the other file holds the state before it
    return sorted(found, key=lambda s: s[0])


def read_state(spark: SparkSession, path: str):
    """The value last stored by ``write_state``, or None."""
    states = _states(spark, path)
    return states[-1][1] if states else None


def write_state(spark: SparkSession, path: str, value) -> None:
    """Store a small JSON value beside a table. Two files take turns, so a crash never loses the earlier value."""
    states = _states(spark, path)
    number = states[-1][0] + 1 if states else 0
    file = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_state/{number % 2}.json")
    out = file.getFileSystem(spark._jsc.hadoopConfiguration()).create(file, True)
    try:
        out.write(bytearray(json.dumps([number, value]).encode()))
    finally:
        out.close()


def _folder(path: str, part: int, place: int) -> str:
    return f"{path.rstrip('/')}/{PLACE}={place}/{PART}={part}"


def _read_parts(spark: SparkSession, path: str, schema: T.StructType, places: list, wanted) -> DataFrame:
    folders = [_folder(path, i, places[i]) for i in wanted if places[i] is not None]
    if not folders:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(LIVE, T.BooleanType())])).parquet(*folders)
    return stored.filter(LIVE).drop(LIVE)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The current rows of the table at ``path``, or None if there is no table yet."""
    places = read_state(spark, path)
    return None if places is None else _read_parts(spark, path, schema, places, range(len(places)))


def _update(spark: SparkSession, path: str, keys: list[str], changes: DataFrame, combine: Callable[[DataFrame], DataFrame],
            parts: int) -> None:
    places = read_state(spark, path) or [None] * parts
    part = F.pmod(F.xxhash64(*keys), F.lit(len(places))).cast("int")
    touched = sorted(r[0] for r in changes.select(part).distinct().collect())
    if touched:
        free = [0 if p is None else 1 - p for p in places]
        rows = combine(_read_parts(spark, path, changes.schema, places, touched)).withColumn(PART, part)
        rows = rows.withColumn(PLACE, F.element_at(F.array(*map(F.lit, free)), F.col(PART) + 1))
        rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(PLACE, PART).parquet(path)
        places = [free[i] if i in touched else p for i, p in enumerate(places)]
    write_state(spark, path, places)


def merge_by_key(spark: SparkSession, path: str, keys: list[str], updates: DataFrame,
                 resolve: Callable[[DataFrame], DataFrame], parts: int = PARTS) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` and return its new state.

    ``updates`` has the stored table's schema. ``resolve`` turns stored and new
    rows together into the rows to keep, at least one for each of ``keys``. It
    must be idempotent and free of order (for example: keep the highest
    revision), so that replaying the same updates changes nothing.
    """
    combine = lambda stored: resolve(stored.unionByName(updates)).select(*updates.columns).withColumn(LIVE, F.lit(True))
    _update(spark, path, keys, updates, combine, parts)
    return read_keyed(spark, path, updates.schema)


def upsert(spark: SparkSession, path: str, keys: list[str], changes: DataFrame, keep: Column | None = None,
           parts: int = PARTS) -> None:
    """Put the rows of ``changes``, one per key, in place of the stored rows of their keys.

    Keys whose row ``keep`` rejects leave the table. Their rows stay in the
    files, marked, until their part is written again.
    """
    # The changes are read several times; keeping them avoids computing them anew.
    changes = changes.persist()
    live = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))

    def combine(stored: DataFrame) -> DataFrame:
        changed = changes.select(*[F.col(k).alias(f"_changed_{k}") for k in keys])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_changed_{k}")) for k in keys])
        return stored.join(changed, same, "left_anti").withColumn(LIVE, F.lit(True)).unionByName(changes.withColumn(LIVE, live))

    try:
        _update(spark, path, keys, changes, combine, parts)
    finally:
        changes.unpersist()
