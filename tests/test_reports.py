"""Queries without exact reference SQL: approximations against exact answers, published
records against the tables they publish, and plan shape."""

import contextlib
import io
import json
import math
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart import catalog
from salesmart.plans import silver as S
from salesmart.plans.warehouse import typed_bronze
from salesmart.sources.jdbc import connection, read_jdbc, text_column_type
from salesmart.sources.raw import load_seed_table, read_seed, text_schema, write_seed
from salesmart.sources.store import TableStore

from .compare import duck


def test_buyer_estimates_within_ten_percent(spark, sf_dir):
    est = {r.product_sku: r.buyers_estimate for r in catalog.QUERIES["approx_buyers_per_product"](spark, sf_dir).collect()}
    _, exact = duck(sf_dir, """select i.sku, count(distinct o.customer) from raw_items i join raw_orders o on i.order_id = o.id
                               where i.sku is not null and o.customer is not null group by i.sku""")
    exact = dict(exact)
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.1 * v for k, v in exact.items())


def test_order_value_quantiles_hit_allowed_ranks(spark, sf_dir):
    got = {r.store_id: r for r in catalog.QUERIES["approx_order_value_quantiles"](spark, sf_dir).collect()}
    _, rows = duck(sf_dir, """select store_id, list(cast(order_total as decimal(18,2)) order by cast(order_total as decimal(18,2)))
                              from raw_orders where store_id is not null and order_total is not null group by store_id""")
    for store, totals in rows:
        n = len(totals)
        r = got[store]
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, t in enumerate(totals) if t == v]
            # With few orders no rank may lie within 0.01 of q; then the nearest rank ceil(q * n) is required.
            assert any(abs(k / n - q) <= 0.01 or k == math.ceil(q * n) for k in ranks), (store, q, v, n)


def test_initial_snapshot_publishes_each_bronze_row_once(spark, sf_dir):
    recs = catalog.QUERIES["publish_initial_snapshot"](spark, sf_dir)
    counts = {r.topic: r["count"] for r in recs.groupBy("topic").count().collect()}
    _, n = duck(sf_dir, "select count(*) from raw_orders")
    assert counts["shop_bronze.bronze_orders"] == n[0][0]
    assert len(counts) == 6
    _, ns = duck(sf_dir, "select count(*) from raw_supplies")
    assert counts["shop_bronze.bronze_supplies"] == ns[0][0]
    sample = recs.where("topic = 'shop_bronze.bronze_stores'").collect()
    _, stores = duck(sf_dir, "select id, name, tax_rate from raw_stores")
    raw = {i: (name, rate) for i, name, rate in stores}
    for r in sample:
        key = json.loads(r.key)["payload"]
        value = json.loads(r.value)["payload"]
        assert value["op"] == "r" and value["before"] is None
        after = value["after"]
        assert after["store_id"] == key["store_id"]
        assert after["store_name"] == raw[key["store_id"]][0]
        assert after["bronze_loaded_at"].endswith("Z")
        if after["tax_rate"] is not None:
            assert len(after["tax_rate"].split(".")[1]) == 6


def test_order_changes_publish_one_record_per_change(spark, sf_dir):
    changes = catalog.QUERIES["order_change_capture"](spark, sf_dir)
    recs = catalog.QUERIES["publish_order_changes"](spark, sf_dir)
    assert recs.count() == changes.count()
    ops = {r.op: r["count"] for r in recs.select(F.get_json_object("value", "$.payload.op").alias("op"))
           .groupBy("op").count().collect()}
    expected = {r._op: r["count"] for r in changes.groupBy("_op").count().collect()}
    assert ops == expected
    one = recs.first()
    after = json.loads(one.value)["payload"]["after"]
    assert isinstance(after["ordered_at"], (int, type(None)))


def test_replicate_all_tables_reports_each_replica(spark, sf_dir):
    summary = {r.table_name: r for r in catalog.QUERIES["replicate_all_tables"](spark, sf_dir).collect()}
    assert len(summary) == 6
    orders = catalog.QUERIES["replica_orders"](spark, sf_dir).count()
    assert summary["bronze_orders"].live_rows == orders


def _formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = ["daily_store_sales", "monthly_type_revenue", "customer_segment_summary", "top_customers_per_store",
           "top_products_per_type", "customer_order_gaps", "basket_size_histogram", "product_pair_counts",
           "product_margin", "perishable_revenue_by_month", "supply_usage", "order_item_reconciliation",
           "cohort_retention", "first_vs_repeat_monthly", "approx_buyers_per_product",
           "approx_order_value_quantiles", "store_tax_reconciliation", "delta_delivery_profile"]


def test_silver_plans_stay_in_the_jvm_and_avoid_single_partition_windows(spark, sf_dir):
    b = typed_bronze(spark, sf_dir, ["customers", "orders", "items", "products", "stores", "supplies"])
    frames = list(S.build_silver(b).items()) + [(n, catalog.QUERIES[n](spark, sf_dir)) for n in REPORTS]
    for name, df in frames:
        plan = _formatted_plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        nodes = re.findall(r"\((\d+)\) (\w+)[^\n]*\n(?:Input \[\d+\]: \[([^\]]*)\])?[^\n]*\n?(?:Arguments: ([^\n]*))?", plan)
        by_id = {int(i): (kind, cols, args) for i, kind, cols, args in nodes}
        for i, (kind, cols, args) in by_id.items():
            if kind == "Exchange" and args.startswith("SinglePartition"):
                consumers = [by_id.get(i + k, ("", "", ""))[0] for k in (1, 2)]
                if "Window" in consumers:
                    # Only the bounded table of bucket sizes may be ranked in one partition.
                    assert {c.split("#")[0].strip() for c in cols.split(",")} <= {"__b", "__n"}, (name, cols)


def test_seed_csv_round_trip_keeps_every_character(spark):
    # Made-up product rows with quoted commas, doubled quotes, spaces, an empty string and NULLs.
    rows = [("A-1", "Pie, warm ", 'say "hi"', "100", "  lead"), ("A-2", "", None, None, "x,\"y\",z ")]
    df = spark.createDataFrame(rows, text_schema(["sku", "name", "type", "price", "description"]))
    folder = tempfile.mkdtemp(prefix="seed-", dir="/tmp")
    write_seed(df.coalesce(1), f"{folder}/seed")
    back = read_seed(spark, f"{folder}/seed", text_schema(df.columns))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    stored = load_seed_table(spark, f"{folder}/seed", df.columns, TableStore(spark, folder), name="raw_products")
    assert stored.count() == 2


@pytest.mark.parametrize("kind", ["VARCHAR(40)", "BIGINT"])
def test_jdbc_ranges_follow_the_keys(spark, kind):
    url = f"jdbc:derby:memory:keys{kind[:3].lower()};create=true"
    conn = connection(spark, url)
    conn.createStatement().execute(f'CREATE TABLE "t" ("id" {kind}, "v" INTEGER)')
    conn.close()
    key = """concat("o'", id * id)""" if kind.startswith("V") else "id * id"
    empty = "id % 100 = 0" if kind == "BIGINT" else "false"  # Spark writes no NULL text to this database's VARCHAR
    df = spark.range(1000).selectExpr(f"if({empty}, null, {key}) id", "int(id) v")
    df.coalesce(1).write.mode("append").jdbc(url, '"t"')
    back = read_jdbc(spark, url, '"t"', "id", ranges=5)
    assert sorted(r.v for r in back.collect()) == list(range(1000))
    sizes = [r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 5 and min(sizes) > 180 and max(sizes) < 220


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_jdbc_range_read_returns_each_row_once(spark, ranges):
    url = f"jdbc:derby:memory:rangetest{ranges};create=true"
    conn = connection(spark, url)
    try:
        conn.createStatement().execute(
            f'CREATE TABLE "t" ("id" {text_column_type(url, key=True)}, "v" {text_column_type(url)})')
    finally:
        conn.close()
    data = [(f"{h}{i}", None if i % 3 == 0 else f"v{i}") for i, h in enumerate("0123456789abcdef" * 3)]
    spark.createDataFrame(data, "id string, v string").write.mode("append").jdbc(url, '"t"')
    back = read_jdbc(spark, url, '"t"', "id", ranges=ranges)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(data, key=str)
    assert back.rdd.getNumPartitions() == ranges


def test_odd_tables_run_every_query(spark, data_root):
    odd = os.path.join(data_root, "odd")
    for name in ["customer_order_gaps", "cohort_retention", "product_pair_counts", "top_customers_per_store",
                 "first_vs_repeat_monthly", "live_store_totals"]:
        assert catalog.QUERIES[name](spark, odd).count() >= 0


def _bronze_rows(df, spec):
    return sorted((tuple(r) for r in df.select(*spec.bronze_columns).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_snapshot_decodes_back_to_the_bronze_tables(spark, data_root, folder):
    from salesmart.plans.bronze import bronze_frame
    from salesmart.sources.raw import read_raw
    from salesmart.specs import ENTITIES
    from salesmart.streaming.publish import initial_snapshot
    from salesmart.streaming.replica import read_replica
    from tests.fixtures import replay
    data_dir = os.path.join(data_root, folder)
    bronze = {e: bronze_frame(read_raw(spark, data_dir, s.raw_table), s) for e, s in ENTITIES.items()}
    records = initial_snapshot(bronze).persist()
    store = replay(spark, [records], list(ENTITIES.values()))
    for e, spec in ENTITIES.items():
        assert _bronze_rows(read_replica(store, spec), spec) == _bronze_rows(bronze[e], spec), e
    records.unpersist()


def test_published_order_changes_turn_the_first_load_into_the_merged_table(spark, sf_dir):
    from salesmart.plans.bronze import BRONZE
    from salesmart.specs import ORDERS
    from salesmart.streaming.capture import change_rows_for_encoding
    from salesmart.streaming.envelope import encode_changes, snapshot_records
    from salesmart.streaming.publish import _two_loads, order_changes
    from salesmart.streaming.replica import read_replica
    from tests.fixtures import replay
    store, _ = _two_loads(spark, sf_dir, "roundtrip")
    old = store.read_version(BRONZE, ORDERS.bronze_table, 1)
    new = store.read_version(BRONZE, ORDERS.bronze_table, 2)
    snapshot = snapshot_records(old, ORDERS).persist()
    # Change offsets come after every snapshot offset.
    after = snapshot.agg(F.max("offset")).first()[0] + 2
    changes = encode_changes(change_rows_for_encoding(order_changes(store, 1, 2), ORDERS), ORDERS, start_offset=after)
    replica = replay(spark, [snapshot, changes], [ORDERS])
    snapshot.unpersist()
    cols = [c for c in ORDERS.bronze_columns if c != ORDERS.loaded_at]
    got = sorted((tuple(r) for r in read_replica(replica, ORDERS).select(*cols).collect()), key=str)
    assert got == sorted((tuple(r) for r in new.select(*cols).collect()), key=str)
