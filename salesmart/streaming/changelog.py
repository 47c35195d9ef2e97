"""Append-only change history and live totals.

``append_history`` adds each distinct change record of a batch to a history table once:
records already stored (same partition and offset) are skipped, so redeliveries and
restarts never add a row twice. The lookup of stored positions is limited to the batch's
offset range, which Parquet row-group statistics prune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import TableStore
from ..specs import EntitySpec, topic_of
from ..operators.merge import KeyViolation, check_keys
from .envelope import decode_changes, filter_tables, parse_envelopes

HISTORY = "history"


def history_path(store: TableStore, spec: EntitySpec) -> str:
    return f"{store.root}/{HISTORY}/{spec.bronze_table}"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether rows are stored under ``path``, also those of a write that was cut off before its end."""
    parts = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/part-*")
    return len(parts.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(parts)) > 0


def append_history(store: TableStore, records: DataFrame, spec: EntitySpec, extra_fields: list[str] | None = None) -> int:
    """Append the batch's new distinct change records of ``spec``; returns how many were added.

    ``extra_fields`` names later added fields to keep as text columns.
    """
    spark = records.sparkSession
    events = decode_changes(filter_tables(records, [topic_of(spec)]), spec, extra_fields).dropDuplicates(["_partition", "_seq"])
    path = history_path(store, spec)
    if _exists(spark, path):
        bounds = events.agg(F.min("_seq").alias("lo"), F.max("_seq").alias("hi")).first()
        if bounds["lo"] is None:
            return 0
        stored = (spark.read.parquet(path).select("_partition", "_seq")
                  .where(F.col("_seq").between(bounds["lo"], bounds["hi"])))
        events = events.join(stored, ["_partition", "_seq"], "left_anti")
    events = events.persist()
    added = events.count()
    if added:
        events.write.mode("append").parquet(path)
    events.unpersist()
    return added


def read_history(store: TableStore, spec: EntitySpec) -> DataFrame:
    return store.spark.read.parquet(history_path(store, spec))


def live_totals(orders: DataFrame, group: str = "store_id", amount: str = "order_total") -> DataFrame:
    """Number of live orders and their summed amount per store; NULL is a store of its own."""
    return orders.groupBy(group).agg(F.count(F.lit(1)).alias("live_orders"),
                                     F.sum(amount).cast("decimal(28,2)").alias("live_sales"))


def append_sink(store: TableStore, records: DataFrame, topic: str, keys: list[str], name: str) -> int:
    """Insert every new record of ``topic`` into the append-only table ``name``; returns rows added.

    The table is created on first use with the key fields and the ``after`` fields as text
    (new fields become new columns). A record already stored (same partition and offset) is
    skipped; a key that is NULL, repeated in the batch or already stored under another
    record fails the batch like a primary-key violation, and nothing is written.
    """
    spark = records.sparkSession
    mine = parse_envelopes(filter_tables(records, [topic])).where(~F.col("_tombstone"))
    fields = sorted({r["f"] for r in mine.select(F.explode(F.map_keys("_payload.after")).alias("f"))
                    .distinct().collect()} - set(keys))
    rows = (mine.select(F.col("partition").alias("_partition"), F.col("offset").alias("_seq"),
                        *[F.col("_key")[k].alias(k) for k in keys],
                        *[F.col("_payload.after")[f].alias(f) for f in fields])
            .dropDuplicates(["_partition", "_seq"]))
    path = f"{store.root}/{HISTORY}/{name}"
    if _exists(spark, path):
        stored = spark.read.parquet(path)
        rows = rows.join(stored.select("_partition", "_seq"), ["_partition", "_seq"], "left_anti")
        taken = stored.select(*keys)
    else:
        taken = None
    rows = rows.persist()
    try:
        check_keys(rows, keys, f"append sink {name}")
        if taken is not None:
            clash = rows.join(taken, keys, "left_semi").limit(1).collect()
            if clash:
                raise KeyViolation(f"key already stored in append sink {name}: "
                                   + "|".join(str(clash[0][k]) for k in keys))
        added = rows.count()
        if added:
            rows.write.mode("append").option("mergeSchema", "true").parquet(path)
        return added
    finally:
        rows.unpersist()


def read_append_sink(store: TableStore, name: str) -> DataFrame:
    return store.spark.read.option("mergeSchema", "true").parquet(f"{store.root}/{HISTORY}/{name}")
