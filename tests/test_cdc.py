"""Change-record replication: ordering, deletes, replays, key changes, new columns, noise,
malformed values, independence from batch boundaries, and capture/encode round trips.
All records here are made up for the tests."""

import datetime as dt
import json
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.sources.store import TableStore
from salesmart.specs import CUSTOMERS, ORDERS
from salesmart.streaming.capture import cdc_capture, change_rows_for_encoding
from salesmart.streaming.envelope import RECORD_SCHEMA, decode_changes, encode_changes, route_topics
from salesmart.streaming.jobs import replicate
from salesmart.streaming.publish import connector_route
from salesmart.streaming.replica import applied_positions, read_replica
from tests.fixtures import replay

TOPIC = "shop_bronze.bronze_customers"
LOADED = "2024-01-01T10:00:00.000000Z"


def rec(offset, key, op=None, name=None, extra=None, topic=TOPIC, partition=0, raw_value=None):
    k = json.dumps({"payload": {"customer_id": key}})
    if raw_value is not None:
        value = raw_value
    elif op is None:
        value = None
    else:
        after = None if op == "d" else {"customer_id": key, "customer_name": name, "bronze_loaded_at": LOADED,
                                        **(extra or {})}
        before = {"customer_id": key} if op == "d" else None
        value = json.dumps({"payload": {"before": before, "after": after, "op": op, "ts_ms": 1000 + offset}})
    return (topic, partition, offset, k, value)


def apply(spark, batches):
    return read_replica(replay(spark, batches, [CUSTOMERS]), CUSTOMERS)


def names(df):
    return sorted((r.customer_id, r.customer_name) for r in df.collect())


def test_last_event_wins(spark):
    assert names(apply(spark, [[rec(1, "a", "r", "one"), rec(2, "a", "u", "two")]])) == [("a", "two")]


def test_delete_then_insert_restores_key(spark):
    batch = [rec(1, "a", "c", "one"), rec(2, "a", "d"), rec(3, "a"), rec(4, "a", "c", "five")]
    assert names(apply(spark, [batch])) == [("a", "five")]


def test_replayed_insert_does_not_revive_deleted_key(spark):
    first = [rec(1, "a", "c", "one"), rec(2, "a", "d"), rec(3, "a")]
    assert names(apply(spark, [first, [rec(1, "a", "c", "one")]])) == []


def test_key_change_leaves_only_new_key(spark):
    batch = [rec(1, "a", "c", "x"), rec(2, "a", "d"), rec(3, "a"), rec(4, "b", "c", "x")]
    assert names(apply(spark, [batch])) == [("b", "x")]


def test_new_field_becomes_a_column(spark):
    df = apply(spark, [[rec(1, "a", "c", "x")], [rec(2, "b", "c", "y", {"email": "b@example.test"})]])
    assert df.columns == ["customer_id", "customer_name", "bronze_loaded_at", "email"]
    assert sorted((r.customer_id, r.email) for r in df.collect()) == [("a", None), ("b", "b@example.test")]


def test_heartbeats_and_other_tables_are_ignored(spark):
    batch = [rec(1, "a", "c", "x"), ("__debezium-heartbeat.shop", 0, 5, '{"payload": {}}', '{"payload": {"ts_ms": 1}}'),
             rec(2, "z", "c", "other", topic="shop_staging.import_log")]
    assert names(apply(spark, [batch])) == [("a", "x")]


def test_malformed_value_fails_instead_of_deleting(spark):
    with pytest.raises(Exception):
        apply(spark, [[rec(1, "a", "c", "x"), rec(2, "a", raw_value="{bad")]])


def test_result_does_not_depend_on_batch_boundaries_or_replays(spark):
    rnd = random.Random(11)
    records, offset = [], 0
    for _ in range(120):
        key = f"k{rnd.randint(0, 9)}"
        op = rnd.choice(["c", "u", "u", "d"])
        offset += 1
        records.append(rec(offset, key, op, f"n{offset}"))
        if op == "d":
            offset += 1
            records.append(rec(offset, key))
    whole = names(apply(spark, [records]))
    cut = sorted(rnd.sample(range(1, len(records)), 4))
    parts = [records[a:b] for a, b in zip([0] + cut, cut + [len(records)])]
    parts[2] = parts[2] + parts[0][:10]
    assert names(apply(spark, parts)) == whole


def test_malformed_value_fails_also_when_a_later_record_follows(spark):
    with pytest.raises(Exception):
        apply(spark, [[rec(1, "a", raw_value="{bad"), rec(2, "a", "c", "x")]])


def test_a_batch_that_runs_again_gives_the_same_tables(spark):
    from salesmart.streaming.jobs import Replicator
    from salesmart.streaming.replica import last_records
    store = TableStore(spark, tempfile.mkdtemp(prefix="again-", dir="/tmp"))
    handler = Replicator(store, [ORDERS], live_totals=True)
    last = last_records(spark.createDataFrame([r for b in _order_batches() for r in b], RECORD_SCHEMA), [ORDERS])
    seen = []
    for _ in range(3):
        handler(last, 0)
        seen.append((sorted(map(tuple, read_replica(store, ORDERS).collect()), key=str),
                     [tuple(r) for r in applied_positions(store).collect()]))
    assert seen[0] == seen[1] == seen[2]
    # only the current version and the one before it are kept
    assert [v for v, _ in store.versions("replica", "bronze_orders")] == [2, 3]


def test_stream_restart_resumes_from_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    inbox, tables = f"{root}/inbox", f"{root}/tables"
    first = [rec(1, "a", "c", "one"), rec(2, "b", "c", "two")]
    spark.createDataFrame(first, RECORD_SCHEMA).write.mode("append").parquet(inbox)
    replicate(spark, inbox, tables, [CUSTOMERS], pattern="part-*.parquet")
    second = [rec(3, "a", "u", "uno"), rec(4, "b", "d"), rec(5, "b")] + first
    spark.createDataFrame(second, RECORD_SCHEMA).write.mode("append").parquet(inbox)
    store = replicate(spark, inbox, tables, [CUSTOMERS], pattern="part-*.parquet")
    assert names(read_replica(store, CUSTOMERS)) == [("a", "uno")]


def _orders(spark, rows):
    schema = ", ".join(f"`{c}` {ORDERS.dtype(c)}" for c in ORDERS.bronze_columns)
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([r + (at,) for r in rows], schema)


def test_capture_encode_decode_round_trip(spark):
    d, t = Decimal, dt.datetime
    old = _orders(spark, [("o1", "c1", t(2024, 1, 1, 8), "s1", d("10.00"), d("1.00"), d("11.00")),
                          ("o2", "c2", t(2024, 1, 2, 9), "s1", d("20.00"), d("2.00"), d("22.00")),
                          ("o3", None, None, None, None, None, None)])
    new = _orders(spark, [("o1", "c1", t(2024, 1, 1, 8), "s1", d("10.00"), d("1.00"), d("11.00")),
                          ("o2", "c2", t(2024, 1, 2, 9), "s2", d("20.00"), d("2.50"), d("22.50")),
                          ("o4", "c4", t(2024, 1, 3, 7, 30), "s1", d("5.00"), None, d("5.00"))])
    changes = cdc_capture(old, new, ["order_id"], ignore=["bronze_loaded_at"])
    assert sorted((r.order_id, r._op) for r in changes.collect()) == [("o2", "u"), ("o3", "d"), ("o4", "c")]
    records = encode_changes(change_rows_for_encoding(changes, ORDERS), ORDERS)
    assert records.where("value is null").count() == 1
    snapshot = encode_changes(old.withColumn("_op", F.lit("r")), ORDERS, seq=F.lit(0))
    shifted = records.withColumn("offset", F.col("offset") + 10)
    replica = read_replica(replay(spark, [snapshot, shifted], [ORDERS]), ORDERS)
    cols = ORDERS.bronze_columns
    assert sorted(tuple(r) for r in replica.select(*cols).collect()) == sorted(tuple(r) for r in new.select(*cols).collect())
    decoded = decode_changes(records, ORDERS).where("not _tombstone")
    assert decoded.count() == 3


def test_route_topics_rewrites_only_full_matches(spark):
    regex, repl = connector_route("shop")
    df = spark.createDataFrame([("shop.a.b",), ("shop.a.b.c",), ("other.a.b",), ("Shop.a.b",), ("shop.a",)], "topic string")
    got = [r.topic for r in route_topics(df, regex, repl).collect()]
    assert got == ["a.b", "shop.a.b.c", "other.a.b", "Shop.a.b", "shop.a"]


def order_rec(offset, key, op=None, store=None, total=None):
    k = json.dumps({"payload": {"order_id": key}})
    if op is None:
        return ("shop_bronze.bronze_orders", 0, offset, k, None)
    after = None if op == "d" else {"order_id": key, "customer_id": "c", "ordered_at": 1704067200000000,
                                    "store_id": store, "subtotal": None, "tax_paid": None,
                                    "order_total": None if total is None else f"{total}.00",
                                    "bronze_loaded_at": LOADED}
    value = json.dumps({"payload": {"before": {"order_id": key} if op == "d" else None, "after": after,
                                    "op": op, "ts_ms": offset}})
    return ("shop_bronze.bronze_orders", 0, offset, k, value)


def _order_batches():
    rnd = random.Random(23)
    records, offset = [], 0
    for _ in range(150):
        key = f"o{rnd.randint(0, 14)}"
        op = rnd.choice(["c", "u", "u", "d"])
        offset += 1
        store = rnd.choice(["s1", "s2", "s3", None])
        total = rnd.choice([None, rnd.randint(1, 90)])
        records.append(order_rec(offset, key, op, store, total))
        if op == "d":
            offset += 1
            records.append(order_rec(offset, key))
    cut = [0, 30, 31, 70, 120, len(records)]
    return [records[a:b] for a, b in zip(cut, cut[1:])]


def test_live_totals_and_relational_rows_follow_updates_and_deletes_across_batches(spark):
    from salesmart.sources.jdbc import JdbcReplica
    from salesmart.streaming.jobs import LIVE_TOTALS
    sink = JdbcReplica(spark, "jdbc:derby:memory:replicatest;create=true", "shop_bronze", "bronze_orders", ORDERS)
    batches = _order_batches()
    batches[3] += batches[0][:5]
    store = replay(spark, batches, [ORDERS], live_totals=True, jdbc=[sink])
    last = {}
    for _, _, offset, key, value in sorted((r for b in batches for r in b), key=lambda r: r[2]):
        after = json.loads(value)["payload"]["after"] if value else None
        last[key] = after and (after["order_id"], after["store_id"], after["order_total"] and Decimal(after["order_total"]))
    live = [row for row in last.values() if row]
    columns = ["order_id", "store_id", "order_total"]
    for rows in (read_replica(store, ORDERS), sink.read()):
        assert sorted(map(tuple, rows.select(columns).collect()), key=str) == sorted(live, key=str)
    totals = {s: (sum(x[1] == s for x in live), [x[2] for x in live if x[1] == s and x[2] is not None]) for _, s, _ in live}
    got = {r.store_id: (r.live_orders, r.live_sales) for r in store.read("replica", LIVE_TOTALS).collect()}
    assert got == {s: (n, sum(amounts) if amounts else None) for s, (n, amounts) in totals.items()}


def test_pinned_replica_folder_resumes_instead_of_replaying(spark, small_dir):
    from salesmart.streaming.jobs import REPLICA_DIR_CONF, run_replica_orders
    spark.conf.set(REPLICA_DIR_CONF, tempfile.mkdtemp(prefix="pinned-", dir="/tmp"))
    try:
        first = sorted(map(tuple, run_replica_orders(spark, small_dir).collect()), key=str)
        second = sorted(map(tuple, run_replica_orders(spark, small_dir).collect()), key=str)
    finally:
        spark.conf.unset(REPLICA_DIR_CONF)
    assert first == second and len(first) > 0


def test_continuous_replication_picks_up_new_files(spark):
    from salesmart.streaming.jobs import start_replication
    root = tempfile.mkdtemp(prefix="continuous-", dir="/tmp")
    inbox, tables = f"{root}/inbox", f"{root}/tables"
    spark.createDataFrame([rec(1, "a", "c", "one")], RECORD_SCHEMA).write.mode("append").parquet(inbox)
    query = start_replication(spark, inbox, tables, [CUSTOMERS], interval="1 second", pattern="part-*.parquet")
    try:
        query.processAllAvailable()
        spark.createDataFrame([rec(2, "a", "u", "uno"), rec(3, "b", "c", "two")], RECORD_SCHEMA) \
            .write.mode("append").parquet(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert names(read_replica(TableStore(spark, tables), CUSTOMERS)) == [("a", "uno"), ("b", "two")]


def test_jdbc_replica_keeps_times_whatever_the_zone_of_the_machine(spark):
    from salesmart.sources.jdbc import JdbcReplica
    zones = spark.sparkContext._jvm.java.util.TimeZone
    before = zones.getDefault()
    # made up for the test: around both changes of the clocks in New York, and without a time
    times = ["2023-11-05 05:16:39", "2023-11-05 06:16:39", "2023-03-12 02:30:00.123456", None]
    rows = ", ".join(f"('o{i}', {f'TIMESTAMP_NTZ {t!r}' if t else 'NULL'}, 'c')" for i, t in enumerate(times))
    changes = spark.sql(f"SELECT * FROM VALUES {rows} AS t(order_id, ordered_at, _op)")
    try:
        zones.setDefault(zones.getTimeZone("America/New_York"))
        sink = JdbcReplica(spark, "jdbc:derby:memory:zonetest;create=true", "shop_bronze", "bronze_orders", ORDERS, {"user": "shop"})
        sink.apply(changes)
        back = {r[0]: r[1] for r in sink.read().select("order_id", F.col("ordered_at").cast("string")).collect()}
    finally:
        zones.setDefault(before)
    assert back == {f"o{i}": t for i, t in enumerate(times)}


def test_hex_ranges_are_as_many_as_asked_for():
    from salesmart.sources.jdbc import hex_boundaries
    assert hex_boundaries(1) == []
    assert hex_boundaries(4) == ["4", "8", "c"]
    many = hex_boundaries(100)
    assert len(set(many)) == 99 and many == sorted(many)


def test_relational_replicas_of_all_tables_equal_the_file_replicas_after_a_restart(spark, small_dir):
    from salesmart.specs import ENTITIES
    from salesmart.streaming.jobs import JDBC_LOGIN_CONFS, JDBC_URL_CONF, REPLICA_DIR_CONF, run_replicate_all_tables_jdbc
    root = tempfile.mkdtemp(prefix="relational-", dir="/tmp")
    # the login is made up for the test
    settings = {JDBC_URL_CONF: "jdbc:derby:memory:alltables;create=true", REPLICA_DIR_CONF: root,
                JDBC_LOGIN_CONFS["user"]: "shop", JDBC_LOGIN_CONFS["password"]: "secret"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        first = run_replicate_all_tables_jdbc(spark, small_dir)
        rows = sorted(map(tuple, first.collect()), key=str)
        again = sorted(map(tuple, run_replicate_all_tables_jdbc(spark, small_dir).collect()), key=str)
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert again == rows
    store = replicate(spark, small_dir, tempfile.mkdtemp(prefix="files-", dir="/tmp"), list(ENTITIES.values()))
    for spec in ENTITIES.values():
        replica = read_replica(store, spec)
        cols = [c for c in first.columns if c in replica.columns]
        at = [first.columns.index(c) for c in cols]
        got = sorted((tuple(r[i] for i in at) for r in rows if r[0] == spec.bronze_table), key=str)
        assert got == sorted(map(tuple, replica.select(*cols).collect()), key=str)
