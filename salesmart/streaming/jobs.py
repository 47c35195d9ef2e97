"""Streaming jobs over a delivery of change records.

The change records are read with Structured Streaming: from Kafka where a broker is
configured, or from Parquet files with the same ``topic, partition, offset, key, value``
columns dropped into a folder. A streaming aggregation keeps the last record per key, and each
micro-batch merges the keys it touches with ``foreachBatch``: the callback only builds plans, so
rows stay on the executors. The stream keeps its position in
a checkpoint folder under the shared work folder and stops once everything available has
been consumed (``availableNow``); run it on a schedule, or with a processing-time trigger,
to keep replicas current.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder, prepare
from ..sources.jdbc import JdbcReplica
from ..sources.store import TableStore
from ..specs import ENTITIES, ORDERS, EntitySpec, topic_of
from . import changelog as CL
from .envelope import RECORD_SCHEMA, fields_by_topic
from .replica import (KEPT_VERSIONS, REPLICA, advance_positions, applied_positions, apply_last_records, last_records,
                      read_replica)

CHANGE_FILES = "change_records*.parquet"
LIVE_TOTALS = "live_store_totals"
# Tables of one batch that are merged at the same time.
PARALLEL_TABLES = 3


def file_change_stream(spark: SparkSession, folder: str, pattern: str = CHANGE_FILES,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Change records dropped into ``folder`` as Parquet files, or as folders of part files, as a stream."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def kafka_change_stream(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """Change records from Kafka topics (needs the Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest").load())
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


KAFKA_PREFIX = "kafka://"


def read_changes(spark: SparkSession, source: str, topics: list[str] | None = None, pattern: str = CHANGE_FILES,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Change records as a stream from ``kafka://host:port[,host:port]`` (subscribing to
    ``topics``) or from Parquet files dropped into the folder ``source``."""
    if source.startswith(KAFKA_PREFIX):
        if not topics:
            raise ValueError("a Kafka source needs the topics to subscribe to")
        return kafka_change_stream(spark, source[len(KAFKA_PREFIX):], topics)
    return file_change_stream(spark, source, pattern, max_files_per_trigger)


def run_until_drained(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Apply ``handler(batch_df, batch_id)`` to every available batch, then stop."""
    (stream.writeStream.foreachBatch(handler).outputMode(mode).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


class Replicator:
    """``foreachBatch`` handler that merges the last records of touched keys into the replicas of
    ``specs`` and, optionally, into relational tables and live order totals."""

    def __init__(self, store: TableStore, specs: list[EntitySpec], live_totals: bool = False,
                 jdbc: list[JdbcReplica] | None = None):
        self.store = store
        self.specs = specs
        self.live_totals = live_totals
        self.jdbc = {sink.spec.entity: sink for sink in jdbc or []}

    def __call__(self, last: DataFrame, batch_id: int) -> None:
        # stored first, since Spark's state may be asked only once per batch
        last = self.store.replace_and_read(last, REPLICA, "last_records", keep=1)
        reached = last.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
        topics = {r["topic"] for r in last.select("topic").distinct().collect()}
        touched = [s for s in self.specs if topic_of(s) in topics]
        if touched:
            new_fields = fields_by_topic(last, touched)
            with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
                list(pool.map(lambda spec: self.merge(last, spec, new_fields.get(topic_of(spec), [])), touched))
            advance_positions(self.store, reached)

    def merge(self, last: DataFrame, spec: EntitySpec, new_fields: list[str]) -> None:
        events = apply_last_records(self.store, last, spec, new_fields)
        if spec.entity in self.jdbc:
            self.jdbc[spec.entity].apply(events)
        if self.live_totals and spec.entity == ORDERS.entity:
            totals = CL.live_totals(read_replica(self.store, spec))
            self.store.replace(totals, REPLICA, LIVE_TOTALS, keep=KEPT_VERSIONS)


def replicate(spark: SparkSession, folder: str, root: str, specs: list[EntitySpec], live_totals: bool = False,
              jdbc: list[JdbcReplica] | None = None, pattern: str = CHANGE_FILES,
              max_files_per_trigger: int | None = None) -> TableStore:
    """Consume every available change record of ``folder`` (a folder of Parquet files, or
    ``kafka://servers``) into replicas under ``root``."""
    store = TableStore(spark, root)
    stream = read_changes(spark, folder, [topic_of(s) for s in specs], pattern, max_files_per_trigger)
    run_until_drained(last_records(stream, specs), Replicator(store, specs, live_totals, jdbc),
                      os.path.join(root, "_checkpoints", "changes"), mode="update")
    return store


def record_history(spark: SparkSession, folder: str, root: str, specs: list[EntitySpec], pattern: str = CHANGE_FILES,
                   max_files_per_trigger: int | None = None) -> TableStore:
    """Append every available change record of ``specs`` to their history tables under ``root``, once each."""
    store = TableStore(spark, root)

    def append(batch: DataFrame, batch_id: int) -> None:
        for spec in specs:
            CL.append_history(store, batch, spec)

    stream = read_changes(spark, folder, [topic_of(s) for s in specs], pattern, max_files_per_trigger)
    run_until_drained(stream, append, os.path.join(root, "_checkpoints", "history"))
    return store


def start_replication(spark: SparkSession, folder: str, root: str, specs: list[EntitySpec],
                      interval: str = "1 minute", live_totals: bool = False, jdbc: list[JdbcReplica] | None = None,
                      pattern: str = CHANGE_FILES):
    """Keep replicas current continuously: a micro-batch every ``interval``; returns the running
    query (stop it with ``query.stop()``; a later start resumes from the checkpoint)."""
    handler = Replicator(TableStore(spark, root), specs, live_totals, jdbc)
    stream = read_changes(spark, folder, [topic_of(s) for s in specs], pattern)
    return (last_records(stream, specs).writeStream.foreachBatch(handler).outputMode("update")
            .option("checkpointLocation", os.path.join(root, "_checkpoints", "changes"))
            .trigger(processingTime=interval).start())


# -- jobs ---------------------------------------------------------------------------------------

REPLICA_DIR_CONF = "salesmart.replica.dir"


def replica_root(spark: SparkSession, name: str) -> str:
    """Where a replication job keeps its tables and stream checkpoint.

    A deployment sets ``salesmart.replica.dir`` so every run of a job uses the same folder and
    a restart resumes from its checkpoint; without it each run starts in a fresh folder.
    """
    pinned = spark.conf.get(REPLICA_DIR_CONF, None)
    return f"{pinned.rstrip('/')}/{name}" if pinned else new_run_folder(spark, name)


def _replica_job(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    prepare(spark)
    spec = ENTITIES[entity]
    store = replicate(spark, data_dir, replica_root(spark, f"replica_{entity}"), [spec])
    return read_replica(store, spec)


def run_replica_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders replica from the change stream: snapshots, upserts, deletes and tombstones."""
    return _replica_job(spark, data_dir, "orders")


def run_replica_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers replica, gaining the columns that later events carry."""
    return _replica_job(spark, data_dir, "customers")


def run_replica_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replica_job(spark, data_dir, "items")


def run_replica_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replica_job(spark, data_dir, "products")


def run_replica_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replica_job(spark, data_dir, "stores")


def run_replica_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replica_job(spark, data_dir, "supplies")


def replica_summary(store: TableStore) -> DataFrame:
    """Per replica: live rows and the highest applied offset."""
    reached = applied_positions(store).groupBy("topic").agg(F.max("offset").alias("max_offset"))
    rows = None
    for spec in ENTITIES.values():
        count = read_replica(store, spec).agg(F.count(F.lit(1)).alias("live_rows")).select(
            F.lit(topic_of(spec)).alias("topic"), F.lit(spec.bronze_table).alias("table_name"), "live_rows")
        rows = count if rows is None else rows.unionByName(count)
    return rows.join(reached, "topic", "left").select("table_name", "live_rows", "max_offset")


def run_replicate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream keeping all six bronze replicas current, each with its own key."""
    prepare(spark)
    store = replicate(spark, data_dir, replica_root(spark, "replicate_all"), list(ENTITIES.values()))
    return replica_summary(store)


def run_order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct order change record, decoded and typed, in an append-only history."""
    prepare(spark)
    store = record_history(spark, data_dir, replica_root(spark, "order_change_log"), [ORDERS])
    return CL.read_history(store, ORDERS).drop("_tombstone")


def customer_change_counts(history: DataFrame, replica: DataFrame) -> DataFrame:
    """Per customer key: snapshot, insert, update and delete events, and whether it survives."""
    events = history.where(~F.col("_tombstone"))
    counts = events.groupBy("customer_id").agg(
        F.count_if(F.col("_op") == "r").alias("snapshots"), F.count_if(F.col("_op") == "c").alias("inserts"),
        F.count_if(F.col("_op") == "u").alias("updates"), F.count_if(F.col("_op") == "d").alias("deletes"))
    keys = history.select("customer_id").distinct()
    live = replica.select("customer_id").withColumn("present", F.lit(True))
    out = keys.join(counts, "customer_id", "left").join(live, "customer_id", "left")
    return out.select("customer_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                       for c in ["snapshots", "inserts", "updates", "deletes"]],
                      F.coalesce("present", F.lit(False)).alias("present"))


def run_customer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    spec = ENTITIES["customers"]
    root = replica_root(spark, "customer_changes")
    store = replicate(spark, data_dir, root, [spec])
    record_history(spark, data_dir, root, [spec])
    return customer_change_counts(CL.read_history(store, spec), read_replica(store, spec))


def run_live_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store count and sum of live orders, updated batch by batch as orders change."""
    prepare(spark)
    store = replicate(spark, data_dir, replica_root(spark, "live_store_totals"), [ORDERS], live_totals=True)
    totals = store.read_or_none(REPLICA, LIVE_TOTALS)
    return CL.live_totals(read_replica(store, ORDERS)) if totals is None else totals


JDBC_URL_CONF = "salesmart.replica.jdbc.url"
JDBC_LOGIN_CONFS = {"user": "salesmart.replica.jdbc.user", "password": "salesmart.replica.jdbc.password"}


def relational_replicas(spark: SparkSession, data_dir: str, name: str, specs: list[EntitySpec]) -> dict[str, JdbcReplica]:
    """Replicas of ``specs`` in a relational database, by entity, brought up to date from one stream.

    The database is the one named by ``salesmart.replica.jdbc.url``, with the login in
    ``salesmart.replica.jdbc.user`` and ``.password``; a restart resumes from the checkpoint in
    ``salesmart.replica.dir``. Without a url, an embedded in-memory database private to this
    process is filled from the start of the stream.
    """
    prepare(spark)
    url = spark.conf.get(JDBC_URL_CONF, None)
    folder = replica_root(spark, name) if url else new_run_folder(spark, name)
    login = {key: spark.conf.get(conf) for key, conf in JDBC_LOGIN_CONFS.items() if spark.conf.get(conf, None)}
    url = url or f"jdbc:derby:memory:{os.path.basename(folder)};create=true"
    sinks = {s.entity: JdbcReplica(spark, url, "shop_bronze", s.bronze_table, s, login) for s in specs}
    for sink in sinks.values():
        sink.create()
    replicate(spark, data_dir, folder, specs, jdbc=list(sinks.values()))
    return sinks


def run_replica_orders_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders replica maintained in a relational table by primary key, read back."""
    sinks = relational_replicas(spark, data_dir, "replica_orders_jdbc", [ORDERS])
    return sinks[ORDERS.entity].read().select(*ORDERS.bronze_columns)


ALL_TABLES_COLUMNS = [
    "customer_id", "order_id", "item_id", "product_sku", "store_id", "supply_id", "customer_name", "email", "ordered_at",
    "subtotal", "tax_paid", "order_total", "product_name", "product_type", "price", "product_description", "store_name",
    "opened_at", "tax_rate", "supply_name", "cost", "is_perishable", "bronze_loaded_at",
]


def run_replicate_all_tables_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six tables maintained in a relational database from one stream, and every row of them read back."""
    sinks = relational_replicas(spark, data_dir, "replicate_all_jdbc", list(ENTITIES.values()))
    out = None
    for entity, sink in sinks.items():
        rows = sink.read().withColumn("table_name", F.lit(ENTITIES[entity].bronze_table))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    if "email" not in out.columns:  # appears with later customer updates only
        out = out.withColumn("email", F.lit(None).cast("string"))
    return out.select("table_name", *ALL_TABLES_COLUMNS)


def replica_drift(replica: DataFrame, bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """Reconcile a replica with a bronze table: keys equal, different (any bronze column but the
    load time differs, NULL equal to NULL), only in the replica, or only in bronze."""
    keys = list(spec.keys)
    cols = [c for c in spec.bronze_columns if c not in keys and c != spec.loaded_at]
    r = replica.select(*keys, *[F.col(c).alias(f"__r_{c}") for c in cols], F.lit(True).alias("__in_r"))
    b = bronze.select(*keys, *cols, F.lit(True).alias("__in_b"))
    same = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        same = term if same is None else same & term
    status = (F.when(F.col("__in_b").isNull(), F.lit("replica_only"))
              .when(F.col("__in_r").isNull(), F.lit("bronze_only"))
              .when(same, F.lit("equal")).otherwise(F.lit("different")))
    return (r.join(b, keys, "full").groupBy(F.lit(spec.bronze_table).alias("table_name"), status.alias("status"))
            .agg(F.count(F.lit(1)).alias("keys")))


def run_replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six replicas from the change stream, reconciled with bronze loaded from the extracts."""
    from ..plans.warehouse import typed_bronze
    prepare(spark)
    store = replicate(spark, data_dir, replica_root(spark, "replica_drift"), list(ENTITIES.values()))
    bronze = typed_bronze(spark, data_dir, list(ENTITIES))
    parts = [replica_drift(read_replica(store, spec), bronze[e], spec) for e, spec in ENTITIES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


IMPORT_LOG_TOPIC = "shop_staging.import_log"


class AppendSinkHandler:
    """``foreachBatch`` handler appending one topic's records to a keyed append-only table."""

    def __init__(self, store: TableStore, topic: str, keys: list[str], name: str):
        self.store, self.topic, self.keys, self.name = store, topic, keys, name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        CL.append_sink(self.store, batch, self.topic, self.keys, self.name)


def run_import_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the import-log topic appended once to a table keyed by log_id."""
    prepare(spark)
    root = replica_root(spark, "import_log")
    store = TableStore(spark, root)
    handler = AppendSinkHandler(store, IMPORT_LOG_TOPIC, ["log_id"], "import_log")
    run_until_drained(file_change_stream(spark, data_dir), handler, os.path.join(root, "_checkpoints", "changes"))
    return CL.read_append_sink(store, "import_log").select("log_id", "note")
