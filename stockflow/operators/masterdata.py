"""Master-data audits: repeated keys in item-maintenance documents and dangling id references.

Key counts are aggregates, not per-row regroupings: each (document, key,
value) is counted once with partial aggregation, and every line reads its
three counts back through one equi-join. A document or a value that holds a
large share of the rows is split across tasks by the aggregate (and by
adaptive skew handling in the join) instead of landing in one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_KEYS = ["line_no", "warehouse_seq", "item_seq"]


def _long_keys(item_slot: DataFrame, keys: list[str]) -> DataFrame:
    """One row per line and audited key: (slot_id, doc_id, key_name, key_value)."""
    pairs = F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).cast("int").alias("key_value")) for k in keys])
    return item_slot.select("slot_id", "doc_id", F.explode(pairs).alias("k")).select(
        "slot_id", "doc_id", "k.key_name", "k.key_value"
    )


def key_frequencies(item_slot: DataFrame, keys: list[str] = AUDIT_KEYS) -> DataFrame:
    """Occurrences of each value of each key within each document; null is a value of its own."""
    return _long_keys(item_slot, keys).groupBy("doc_id", "key_name", "key_value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def duplicate_severity(item_slot: DataFrame, keys: list[str] = AUDIT_KEYS) -> DataFrame:
    """Per line: how often each key value occurs in its document, and a severity.

    'error' when any count exceeds 2, 'warning' when any count is 2, else 'ok'.
    Nulls are matched with null-safe equality, so they form one group, apart
    from 0.
    """
    freq = key_frequencies(item_slot, keys)
    lines = _long_keys(item_slot, keys)
    cond = (
        (lines["doc_id"] == freq["doc_id"])
        & (lines["key_name"] == freq["key_name"])
        & lines["key_value"].eqNullSafe(freq["key_value"])
    )
    joined = lines.join(freq, cond, "inner").select(lines["slot_id"], lines["doc_id"], lines["key_name"], "occurrences")
    counts = joined.groupBy("slot_id", "doc_id").agg(
        *[F.max(F.when(F.col("key_name") == k, F.col("occurrences"))).alias(f"{k}_count") for k in keys]
    )
    top = F.greatest(*[F.col(f"{k}_count") for k in keys])
    severity = F.when(top > 2, "error").when(top == 2, "warning").otherwise("ok")
    return counts.withColumn("severity", severity).select("slot_id", "doc_id", *[f"{k}_count" for k in keys],
                                                          "severity")


def dangling_references(refs: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Values of fact columns that name no master record, with their raw row counts.

    Each reference is (name, fact frame, fact column, master frame, master
    column). Facts are counted per value first (partial aggregation), then
    anti-joined against the distinct master ids; nulls are not references.
    """
    parts = []
    for name, fact, col, master, master_col in refs:
        counts = fact.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_id")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        ids = master.select(F.col(master_col).alias("missing_id")).distinct()
        parts.append(counts.join(ids, "missing_id", "left_anti").select(
            F.lit(name).alias("reference"), F.col("missing_id").cast("bigint"), "rows"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_stops(route_header: DataFrame, route_stop: DataFrame, added: DataFrame) -> DataFrame:
    """Stops of approved route sheets whose stop number or shop occurs more than once on the sheet.

    ``added`` holds stops put on the sheets by hand. More than two occurrences
    are an 'error', two a 'warning'.
    """
    columns = ["route_doc_id", "stop_id", "stop_seq", "shop_id"]
    stops = route_stop.select(*columns, F.lit(False).alias("added")).unionByName(added.select(*columns, F.lit(True).alias("added")))
    sheets = route_header.filter(F.col("doc_status") == "C").select("route_doc_id", "bill_no")
    stops = stops.join(sheets, "route_doc_id")
    for key, name in (("stop_seq", "seq_count"), ("shop_id", "shop_count")):
        counts = stops.groupBy("route_doc_id", F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias(name))
        same = (stops["route_doc_id"] == counts["route_doc_id"]) & stops[key].eqNullSafe(counts["_key"])
        stops = stops.join(counts, same).drop(counts["route_doc_id"]).drop("_key")
    most = F.greatest("seq_count", "shop_count")
    return stops.filter(most > 1).select(
        "route_doc_id", "bill_no", "added", "stop_id", "stop_seq", "shop_id", "seq_count", "shop_count",
        F.when(most > 2, "error").otherwise("warning").alias("severity"),
    )
