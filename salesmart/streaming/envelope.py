"""Change records: keyed JSON envelopes, one topic per bronze table.

A record has ``topic, partition, offset, key, value``. The key is ``{"payload": {<key
columns>}}``; the value is ``{"payload": {"before", "after", "source", "op", "ts_ms"}}`` with
``op`` one of ``r`` (snapshot read), ``c``, ``u``, ``d``; a NULL value is a tombstone that
follows a delete. Decimals travel as text with their scale, zoneless timestamps as epoch
microseconds, zoned ones as ISO text in UTC with a trailing ``Z``, booleans as JSON booleans.

Decoding parses ``after`` as a text map, so fields the reader does not know yet (a column
added upstream) are kept instead of dropped, and types each known field by the entity spec.
A value that is not valid JSON fails the query; it is never taken for a tombstone.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ntz_to_micros, typed_from_text, utc_iso_text
from ..specs import BRONZE_SCHEMA, EntitySpec, topic_of

RECORD_SCHEMA = "topic string, partition int, offset bigint, key string, value string"

# Topic prefix the change connector uses for its heartbeat messages.
HEARTBEAT_PREFIX = "__debezium-heartbeat"

VALUE_SCHEMA = ("payload struct<op string, ts_ms bigint, before map<string,string>, "
                "after map<string,string>>")
KEY_SCHEMA = "payload map<string,string>"
FAILFAST = {"mode": "FAILFAST"}

DEFAULT_PARTITIONS = 3


def drop_heartbeats(records: DataFrame) -> DataFrame:
    """Keep heartbeat messages out of table data."""
    return records.where(~F.col("topic").startswith(HEARTBEAT_PREFIX))


def filter_tables(records: DataFrame, topics: list[str]) -> DataFrame:
    """Keep only records of the listed topics (schema.table names)."""
    return records.where(F.col("topic").isin(topics))


def route_topics(records: DataFrame, regex: str, replacement: str) -> DataFrame:
    """Rewrite topic names that match ``regex`` in full; other names and all keys pass unchanged."""
    anchored = regex if regex.startswith("^") else "^" + regex
    anchored = anchored if anchored.endswith("$") else anchored + "$"
    topic = F.col("topic")
    routed = F.when(topic.rlike(anchored), F.regexp_replace(topic, anchored, replacement)).otherwise(topic)
    return records.withColumn("topic", routed)


# -- decoding ------------------------------------------------------------------------------------

def parse_envelopes(records: DataFrame) -> DataFrame:
    """Records with parsed ``_key`` (text map), ``_payload`` (struct) and ``_tombstone``."""
    return records.select(
        "*",
        F.from_json("key", KEY_SCHEMA, FAILFAST)["payload"].alias("_key"),
        F.from_json("value", VALUE_SCHEMA, FAILFAST)["payload"].alias("_payload"),
        F.col("value").isNull().alias("_tombstone"))


def decode_changes(records: DataFrame, spec: EntitySpec, extra_fields: list[str] | None = None) -> DataFrame:
    """Typed change rows of one entity: ``_partition, _seq, <keys>, _op, _ts_ms, _tombstone``,
    then every bronze column typed (NULL for deletes and tombstones), then ``extra_fields`` as
    text. Key columns come from the record key. ``_seq`` is the record offset."""
    parsed = parse_envelopes(records)
    op = F.col("_payload.op")
    checked_op = (F.when(F.col("_tombstone"), F.lit("d"))
                  .when(op.isin("r", "c", "u", "d"), op)
                  .otherwise(F.raise_error(F.concat(F.lit("change record without a valid op at offset "),
                                                    F.col("offset").cast("string")))))
    after = F.col("_payload.after")
    cols: list[Column] = [F.col("partition").alias("_partition"), F.col("offset").alias("_seq")]
    cols += [F.col("_key")[k].alias(k) for k in spec.keys]
    cols += [checked_op.alias("_op"), F.col("_payload.ts_ms").alias("_ts_ms"), F.col("_tombstone")]
    for name in spec.bronze_columns:
        if name in spec.keys:
            continue
        cols.append(typed_from_text(after[name], spec.dtype(name), f"{spec.entity}.{name}").alias(name))
    for name in extra_fields or []:
        cols.append(after[name].alias(name))
    out = parsed.select(*cols)
    ordered = ["_partition", "_seq", *spec.keys, "_op", "_ts_ms", "_tombstone"]
    ordered += [c for c in spec.bronze_columns if c not in spec.keys] + list(extra_fields or [])
    return out.select(*ordered)


def fields_by_topic(records: DataFrame, specs: list[EntitySpec]) -> dict[str, list[str]]:
    """Per topic, the ``after`` fields its spec does not list, found in one pass over the batch.

    The result is bounded by the number of distinct field names, not by the data.
    """
    known = {topic_of(s): s.bronze_columns for s in specs}
    parsed = parse_envelopes(filter_tables(records, list(known))).where(~F.col("_tombstone"))
    pairs = (parsed.select("topic", F.explode(F.map_keys(F.col("_payload.after"))).alias("f"))
             .distinct().collect())
    out: dict[str, list[str]] = {}
    for r in pairs:
        if r["f"] not in known[r["topic"]]:
            out.setdefault(r["topic"], []).append(r["f"])
    return {t: sorted(v) for t, v in out.items()}


# -- encoding ------------------------------------------------------------------------------------

def _json_value(c: Column, dtype: str) -> Column:
    if dtype.startswith("decimal"):
        return c.cast("string")
    if dtype == "timestamp_ntz":
        return ntz_to_micros(c)
    if dtype == "timestamp":
        return utc_iso_text(c)
    return c


def encode_changes(changes: DataFrame, spec: EntitySpec, op: str | Column = "_op",
                   seq: str | Column | None = None, partitions: int = DEFAULT_PARTITIONS,
                   snapshot: bool = False, start_offset: int = 0) -> DataFrame:
    """Keyed change envelopes for rows holding the bronze columns plus an op column.

    Deletes get ``before`` with the key only and ``after`` NULL, and are followed by a
    tombstone. ``partition`` is a hash of the key, so a key always lands in one partition;
    ``offset`` is ``start_offset + 2 * seq`` (``+ 1`` for the tombstone after a delete). When
    appending to a topic folder that already holds records, pass a ``start_offset`` above its
    largest offset so readers apply the new records after the old ones.
    """
    op_col = F.col(op) if isinstance(op, str) else op
    seq_col = (F.monotonically_increasing_id() if seq is None else (F.col(seq) if isinstance(seq, str) else seq))
    now_ms = int(time.time() * 1000)
    key_struct = F.struct(*[F.col(k).alias(k) for k in spec.keys])
    after = F.struct(*[_json_value(F.col(c), spec.dtype(c)).alias(c) for c in spec.bronze_columns])
    source = F.struct(F.lit(BRONZE_SCHEMA).alias("schema"), F.lit(spec.bronze_table).alias("table"),
                      F.lit("true" if snapshot else "false").alias("snapshot"))
    is_delete = op_col == "d"
    payload = F.struct(
        F.when(is_delete, key_struct).alias("before"),
        F.when(~is_delete, after).alias("after"),
        source.alias("source"), op_col.alias("op"), F.lit(now_ms).cast("bigint").alias("ts_ms"))
    opts = {"ignoreNullFields": "false"}
    partition = (F.abs(F.xxhash64(*[F.col(k) for k in spec.keys])) % partitions).cast("int")
    key_json = F.to_json(F.struct(key_struct.alias("payload")), opts)
    offset = (F.lit(start_offset).cast("bigint") + F.col("__seq") * 2).cast("bigint")
    event = F.struct(partition.alias("partition"), offset.alias("offset"), key_json.alias("key"),
                     F.to_json(F.struct(payload.alias("payload")), opts).alias("value"))
    tombstone = F.struct(partition.alias("partition"), (offset + 1).alias("offset"), key_json.alias("key"),
                         F.lit(None).cast("string").alias("value"))
    # Both records of a delete come from the same row, so they share one sequence number.
    records = F.when(is_delete, F.array(event, tombstone)).otherwise(F.array(event))
    return (changes.withColumn("__seq", seq_col).select(F.explode(records).alias("r"))
            .select(F.lit(topic_of(spec)).alias("topic"), "r.partition", "r.offset", "r.key", "r.value"))


def snapshot_records(bronze: DataFrame, spec: EntitySpec, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Every row of a bronze table once, as an ``r`` (snapshot read) record."""
    return encode_changes(bronze.withColumn("_op", F.lit("r")), spec, partitions=partitions, snapshot=True)
