"""Replicas of the bronze tables kept current from the change stream.

A streaming aggregation keeps the last record of every key by offset, in Spark's own keyed
state. Each micro-batch yields the last record of the keys it touches, which is merged into one
plain table per entity: removed keys leave, others are replaced or added. A redelivered or older
record never beats a newer one, so the result does not depend on batch sizes, replays or
restarts, and a batch that runs again after a failure gives the same tables.

Fields that later events carry (a column added upstream) become text columns, NULL for rows
whose last event lacked them. Columns are never dropped or retyped.

Beside the replicas lies a table of positions: the highest offset applied per topic and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import TableStore
from ..specs import EntitySpec, topic_of
from .envelope import decode_changes, drop_heartbeats, filter_tables, parse_envelopes

REPLICA = "replica"
POSITIONS = "positions"
EVENT_COLUMNS = ["_partition", "_seq", "_op", "_ts_ms", "_tombstone"]
# A table's version before the current one stays, for readers that have just opened it.
KEPT_VERSIONS = 2


def last_records(records: DataFrame, specs: list[EntitySpec]) -> DataFrame:
    """The last record of each key of the replicated topics, in the layout of ``records``.

    On a stream, this covers all records seen so far. Every value is parsed before older records
    of a key are dropped, so a malformed one fails the job wherever it stands.
    """
    parsed = parse_envelopes(drop_heartbeats(filter_tables(records, [topic_of(s) for s in specs])))
    op = F.col("_payload.op")
    value = (F.when(F.col("_tombstone") | op.isin("r", "c", "u", "d"), F.col("value"))
             .otherwise(F.raise_error(F.concat(F.lit("change record without a valid op at offset "), F.col("offset")))))
    return (parsed.withColumn("value", value)
            .groupBy("topic", F.array_sort(F.map_entries("_key")).alias("_key"))
            .agg(F.max("offset").alias("offset"), F.max_by(F.struct("partition", "key", "value"), "offset").alias("_last"))
            .select("topic", "_last.partition", "offset", "_last.key", "_last.value"))


def merge_events(table: DataFrame | None, events: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``table`` after the last event of each touched key."""
    live = events.where(F.col("_op") != "d").drop(*EVENT_COLUMNS)
    if table is None:
        return live
    return table.join(events.select(*keys), keys, "left_anti").unionByName(live, allowMissingColumns=True)


def apply_last_records(store: TableStore, last: DataFrame, spec: EntitySpec, new_fields: list[str]) -> DataFrame:
    """Merge the last records of touched keys into the replica of ``spec``; returns them decoded."""
    events = decode_changes(filter_tables(last, [topic_of(spec)]), spec, new_fields)
    merged = merge_events(store.read_or_none(REPLICA, spec.bronze_table), events, list(spec.keys))
    # bronze columns first, then those added later
    order = spec.bronze_columns + [c for c in merged.columns if c not in spec.bronze_columns]
    store.replace(merged.select(order), REPLICA, spec.bronze_table, keep=KEPT_VERSIONS)
    return events


def read_replica(store: TableStore, spec: EntitySpec) -> DataFrame:
    """The live rows of a replica; none before the first event."""
    table = store.read_or_none(REPLICA, spec.bronze_table)
    if table is None:
        return store.spark.createDataFrame([], ", ".join(f"{c} {spec.dtype(c)}" for c in spec.bronze_columns))
    return table


def advance_positions(store: TableStore, reached: DataFrame) -> None:
    """Raise the applied offset of each topic and partition to the one in ``reached``."""
    stored = store.read_or_none(REPLICA, POSITIONS)
    both = reached if stored is None else stored.unionByName(reached)
    store.replace(both.groupBy("topic", "partition").agg(F.max("offset").alias("offset")).coalesce(1),
                  REPLICA, POSITIONS, keep=KEPT_VERSIONS)


def applied_positions(store: TableStore) -> DataFrame:
    """``topic, partition, offset``: the highest offset that the replicas have applied."""
    stored = store.read_or_none(REPLICA, POSITIONS)
    return store.spark.createDataFrame([], "topic string, partition int, offset bigint") if stored is None else stored
