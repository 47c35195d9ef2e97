"""Versions of rows and the lag of replicas, on made-up change records."""

import json
import random

from salesmart.plans.replicated import run_refresh_warehouse_from_replicas
from salesmart.specs import CUSTOMERS
from salesmart.streaming.envelope import RECORD_SCHEMA
from salesmart.streaming.jobs import replicate
from salesmart.streaming.lag import measure_lag
from salesmart.streaming.versions import VERSIONS, keep_versions

TOPIC = "shop_bronze.bronze_customers"
LOADED = "2024-01-01T10:00:00.000000Z"


def record(offset, key, op=None, name=None, email=None, ts=0, partition=0):
    after = None if op == "d" else {"customer_id": key, "customer_name": name, "bronze_loaded_at": LOADED}
    if after and email:
        after["email"] = email
    value = op and json.dumps({"payload": {"before": None, "after": after, "op": op, "ts_ms": ts}})
    return (TOPIC, partition, offset, json.dumps({"payload": {"customer_id": key}}), value)


def changes():
    rng = random.Random(4)
    records, offset = [], 0
    for _ in range(200):
        offset += rng.randint(1, 3)
        key, op = rng.choice("aaaaabcd"), rng.choice("rcuuud")
        records.append(record(offset, key, op, rng.choice(["Ann", "Ann ", None]), rng.choice([None, "x@example.test"]),
                              1000 * offset + rng.randint(-9000, 9000)))
        if op == "d":
            offset += 1
            records.append(record(offset, key))
    return records


def plain_versions(records):
    versions, opened, latest = {}, {}, {}
    for _, _, _, key, value in sorted(set(records), key=lambda r: r[2]):
        key = json.loads(key)["payload"]["customer_id"]
        event = json.loads(value)["payload"] if value else {"op": "d", "ts_ms": 0}
        latest[key] = max(latest.get(key, 0), event["ts_ms"])
        after = event.get("after")
        row = after and (after["customer_name"], after.get("email"))
        current = opened.get(key)
        if current and current[0] == row:
            continue
        if current:
            versions.setdefault(key, []).append((*current[0], current[1], latest[key]))
        opened[key] = row and (row, latest[key])
    for key, current in opened.items():
        if current:
            versions.setdefault(key, []).append((*current[0], current[1], None))
    return sorted((key, i + 1, *v) for key, found in versions.items() for i, v in enumerate(found))


def test_versions_close_in_later_batches_and_after_a_restart(spark, tmp_path):
    records = changes()
    cuts = [0, 60, 61, 150, len(records)]
    batches = [records[a:b] for a, b in zip(cuts, cuts[1:])]
    batches[2] = batches[2] + batches[0][:20]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        if i % 2:  # two files at a time, each a batch of its own, with a restart in between
            store = keep_versions(spark, str(tmp_path / "in"), str(tmp_path / "out"), CUSTOMERS, ["customer_name", "email"],
                                  pattern="part-*.parquet", max_files_per_trigger=1)
            done = [r for b in batches[:i + 1] for r in b]
            rows = store.read(VERSIONS, "bronze_customers").selectExpr(
                "customer_id", "version", "customer_name", "email", "unix_millis(valid_from)", "unix_millis(valid_to)")
            assert sorted(map(tuple, rows.collect())) == plain_versions(done)


def test_lag_counts_waiting_records_once(spark, tmp_path):
    inbox, root = str(tmp_path / "in"), str(tmp_path / "out")
    first = [record(1, "a", "r", "x"), record(5, "b", "r", "y")]
    spark.createDataFrame(first, RECORD_SCHEMA).write.parquet(inbox)
    replicate(spark, inbox, root, [CUSTOMERS], pattern="part-*.parquet")
    later = [record(9, "a", "d"), record(10, "a"), record(10, "a"), record(5, "b", "r", "y"), record(3, "c", "c", "z", partition=1)]
    spark.createDataFrame(later, RECORD_SCHEMA).write.mode("append").parquet(inbox)

    def lag():
        return sorted(map(tuple, measure_lag(spark, inbox, root, "part-*.parquet").collect()))

    assert lag() == [("bronze_customers", 0, 5, 10, 2), ("bronze_customers", 1, None, 3, 1)]
    replicate(spark, inbox, root, [CUSTOMERS], pattern="part-*.parquet")
    assert lag() == [("bronze_customers", 0, 10, 10, 0), ("bronze_customers", 1, 3, 3, 0)]


def test_warehouse_from_replicas_holds_the_items_of_the_last_events(spark, small_dir):
    last, counts = {}, {}
    for r in spark.read.parquet(f"{small_dir}/change_records.parquet").where("topic = 'shop_bronze.bronze_items'").orderBy("offset").collect():
        after = json.loads(r.value)["payload"]["after"] if r.value else None
        last[json.loads(r.key)["payload"]["item_id"]] = after and after["order_id"]
    for key, order in last.items():
        if order:
            counts.setdefault(order, []).append(key)
    got = run_refresh_warehouse_from_replicas(spark, small_dir).where("order_id is not null").collect()
    assert {(r.item_id, r.order_id, r.item_number_in_order, r.items_in_order) for r in got} == {
        (key, order, i + 1, len(keys)) for order, keys in counts.items() for i, key in enumerate(sorted(keys))}
