"""Publishing bronze tables and their changes as keyed change records.

Records are written one folder per topic (``topic=<name>``), the file equivalent of one
Kafka topic per table; ``write_records_kafka`` sends the same columns to a broker. A
snapshot publishes every bronze row once as an ``r`` record before any change; change
publishing derives inserts, updates and deletes between two committed versions of a stored
bronze table and follows each delete with a tombstone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

from ..operators.merge import check_keys
from ..operators.projections import load_time
from ..plans.bronze import BRONZE, bronze_frame, load_bronze
from ..session import new_run_folder, prepare
from ..sources.raw import read_raw
from ..sources.store import TableStore
from ..specs import ENTITIES, ORDERS, ORDERS_DELTA_TABLE, EntitySpec
from .capture import cdc_capture, change_rows_for_encoding
from .envelope import encode_changes, snapshot_records

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value"]


def connector_route(prefix: str) -> tuple[str, str]:
    """Routing rule that strips a connector prefix: ``<prefix>.schema.table`` to ``schema.table``."""
    return re.escape(prefix) + r"\.([^.]+\.[^.]+)", "$1"


def write_records(records: DataFrame, folder: str) -> DataFrame:
    """Write records into one sub-folder per topic and return them as read back."""
    records.write.mode("errorifexists").partitionBy("topic").parquet(folder)
    spark = records.sparkSession
    return spark.read.parquet(folder).select(*RECORD_COLUMNS)


def write_records_kafka(records: DataFrame, servers: str) -> None:
    """Send records to Kafka, keyed, one topic per table (needs the Kafka connector)."""
    (records.select("topic", "key", "value", "partition").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


def initial_snapshot(bronze: dict[str, DataFrame]) -> DataFrame:
    """Snapshot records of every bronze table, keyed by each table's own key."""
    parts = []
    for e, df in bronze.items():
        check_keys(df, list(ENTITIES[e].keys), ENTITIES[e].bronze_table)
        parts.append(snapshot_records(df, ENTITIES[e]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_changes(store: TableStore, old_version: int, new_version: int, spec: EntitySpec = ORDERS) -> DataFrame:
    """Typed change rows of a stored bronze table between two committed versions."""
    old = store.read_version(BRONZE, spec.bronze_table, old_version)
    new = store.read_version(BRONZE, spec.bronze_table, new_version)
    return cdc_capture(old, new, list(spec.keys), ignore=[spec.loaded_at])


def _two_loads(spark: SparkSession, data_dir: str, name: str) -> tuple[TableStore, str]:
    folder = new_run_folder(spark, name)
    store = TableStore(spark, folder)
    at = load_time()
    load_bronze(store, ORDERS, read_raw(spark, data_dir, ORDERS.raw_table), at)
    load_bronze(store, ORDERS, read_raw(spark, data_dir, ORDERS_DELTA_TABLE), at + dt.timedelta(seconds=1))
    return store, folder


def run_publish_initial_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six bronze tables once as snapshot records, one topic per table."""
    prepare(spark)
    at = load_time()
    bronze = {e: bronze_frame(read_raw(spark, data_dir, s.raw_table), s, at) for e, s in ENTITIES.items()}
    folder = new_run_folder(spark, "snapshot")
    return write_records(initial_snapshot(bronze), f"{folder}/topics").select("topic", "key", "value")


def run_order_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and update events of orders between the first load and the merged re-delivery."""
    prepare(spark)
    store, _ = _two_loads(spark, data_dir, "order_capture")
    changes = order_changes(store, 1, 2)
    return changes.select("order_id", "_op", "customer_id", "ordered_at", "store_id", "subtotal", "tax_paid",
                          "order_total")


def run_publish_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order changes between two loads as keyed envelopes with tombstones."""
    prepare(spark)
    store, folder = _two_loads(spark, data_dir, "order_publish")
    changes = order_changes(store, 1, 2)
    records = encode_changes(change_rows_for_encoding(changes, ORDERS), ORDERS)
    return write_records(records, f"{folder}/topics").select("topic", "key", "value")


def route_topics_with_prefix(records: DataFrame, prefix: str) -> DataFrame:
    """Records with connector-prefixed topics routed back to ``schema.table``."""
    from .envelope import route_topics
    regex, replacement = connector_route(prefix)
    return route_topics(records, regex, replacement).select(*RECORD_COLUMNS)


