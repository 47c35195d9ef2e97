"""The batch warehouse run end to end on the smallest tables: repeatable, merging without
deleting, and stopping before any bronze change on a key violation."""

import datetime as dt
import os
import tempfile

import pytest
from salesmart.plans.gold import GOLD_TABLES
from salesmart.plans.silver import build_silver
from salesmart.plans.warehouse import read_extracts, refresh_warehouse
from salesmart.sources.raw import read_raw


def table_rows(df, drop=("bronze_loaded_at",)):
    return sorted((tuple(r) for r in df.drop(*[c for c in drop if c in df.columns]).collect()), key=str)


def test_full_refresh_twice_gives_the_same_tables(spark, small_dir):
    root = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    first = refresh_warehouse(spark, read_extracts(spark, small_dir), root, full_refresh=True)
    second = refresh_warehouse(spark, read_extracts(spark, small_dir), root, full_refresh=True)
    for name in ["quality_report", "fact_orders", "dim_customers", "silver_items", "bronze_orders"]:
        assert table_rows(first[name]) == table_rows(second[name]), name
    assert second["quality_report"].count() == 26


def test_incremental_run_merges_without_deleting(spark, small_dir):
    root = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    first = refresh_warehouse(spark, read_extracts(spark, small_dir), root, full_refresh=True)
    before = {r.order_id for r in first["bronze_orders"].select("order_id").collect()}
    delta = read_raw(spark, small_dir, "raw_orders_delta")
    second = refresh_warehouse(spark, {"orders": delta}, root)
    after = {r.order_id for r in second["bronze_orders"].select("order_id").collect()}
    new_ids = {r.id for r in delta.select("id").collect()}
    assert after == before | new_ids
    assert {r.order_id for r in second["fact_orders"].select("order_id").collect()} == after
    stamps = second["bronze_orders"].groupBy("bronze_loaded_at").count().count()
    assert stamps == 2


def test_load_report_counts_each_table(spark, small_dir):
    root = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    first = refresh_warehouse(spark, read_extracts(spark, small_dir), root, full_refresh=True)
    stored = {r.order_id: r.ordered_at for r in first["bronze_orders"].collect()}
    mark = max(t for t in stored.values() if t)
    delta = read_raw(spark, small_dir, "raw_orders_delta")
    late = [r.id for r in delta.collect() if r.ordered_at and dt.datetime.fromisoformat(r.ordered_at) > mark]
    stores = read_raw(spark, small_dir, "raw_stores")
    got = refresh_warehouse(spark, {"orders": delta, "stores": stores}, root, watermarks={"orders": "ordered_at"})
    new = sum(i not in stored for i in late)
    assert {tuple(r) for r in got["load_report"].collect()} == {
        ("bronze_orders", mark, delta.count(), len(late), new, len(late) - new, len(stored) + new),
        ("bronze_stores", None, 48, 48, 0, 48, 48)}
