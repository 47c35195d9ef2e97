"""Projection, join, aggregate and check operators on small hand-made rows, including NULLs,
repeated keys and values that do not parse."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions.columns import date_key, micros_to_ntz, ntz_to_micros, packed, strict_cast, unpacked, value_segment
from salesmart.operators.aggregates import (distinct_rows, group_avg, group_count, group_count_distinct,
                                            group_first_last, group_sum, high_watermark, union_distinct)
from salesmart.operators.checks import check_not_null, check_primary_key, check_relationship, check_unique
from salesmart.operators.joins import anti_join, attach_rollup, left_expand_using, left_lookup, left_lookup_chain
from salesmart.operators.projections import cast_columns, constant_column, filter_not_null, project_rename


def test_project_rename_reorders_and_repeats(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    out = project_rename(df, [("y", "name"), ("x", "id"), ("x", "id_again")])
    assert out.columns == ["name", "id", "id_again"] and tuple(out.first()) == ("a", 1, 1)


def test_cast_columns_keeps_nulls_and_fails_on_bad_text(spark):
    df = spark.createDataFrame([("12", "0.0625", "True", None), ("7", None, "false", "2024-01-02T03:04:05")],
                               "a string, r string, b string, t string")
    spec = {"a": "decimal(18,2)", "r": "decimal(9,6)", "b": "boolean", "t": "timestamp_ntz"}
    rows = sorted(cast_columns(df, spec).collect(), key=lambda r: r.a)
    assert rows[0].a == Decimal("7.00") and rows[0].r is None and rows[0].b is False
    assert rows[0].t == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows[1].r == Decimal("0.062500") and rows[1].b is True and rows[1].t is None
    for text in ["12x", "12.345"]:
        bad = spark.createDataFrame([(text,)], "a string")
        with pytest.raises(Exception, match="unparsable"):
            bad.select(strict_cast("a", "decimal(18,2)", "a")).collect()
    ok = spark.createDataFrame([("12.300",)], "a string").select(strict_cast("a", "decimal(18,2)", "a").alias("a"))
    assert ok.first().a == Decimal("12.30")


def test_constant_and_not_null_filter(spark):
    df = spark.createDataFrame([(1,), (None,)], "x int")
    out = filter_not_null(constant_column(df, "quantity", 1, "int"), "x")
    assert [tuple(r) for r in out.collect()] == [(1, 1)]


def test_lookups_keep_unmatched_rows_and_null_keys_never_match(spark):
    items = spark.createDataFrame([("i1", "o1"), ("i2", "oX"), ("i3", None)], "item_id string, order_id string")
    orders = spark.createDataFrame([("o1", "c1"), (None, "cN")], "order_id string, customer_id string")
    customers = spark.createDataFrame([("c1", "Ada")], "customer_id string, customer_name string")
    out = left_lookup_chain(items, [(orders, "order_id", ["customer_id"]),
                                    (customers, "customer_id", ["customer_name"])])
    got = sorted((r.item_id, r.customer_id, r.customer_name) for r in out.collect())
    assert got == [("i1", "c1", "Ada"), ("i2", None, None), ("i3", None, None)]
    assert left_lookup(items, orders, "order_id").count() == 3


def test_left_expand_using_keeps_childless_parents(spark):
    parent = spark.createDataFrame([("c1",), ("c2",)], "customer_id string")
    child = spark.createDataFrame([("c1", "o1"), ("c1", "o2")], "customer_id string, order_id string")
    got = sorted((r.customer_id, r.order_id or "") for r in left_expand_using(parent, [(child, ["customer_id"])]).collect())
    assert got == [("c1", "o1"), ("c1", "o2"), ("c2", "")]


def test_attach_rollup_zero_fills_counts_but_not_times(spark):
    dim = spark.createDataFrame([("s1",), ("s2",)], "store_id string")
    roll = spark.createDataFrame([("s1", 3, dt.datetime(2024, 1, 1))], "store_id string, n bigint, first timestamp_ntz")
    got = {r.store_id: (r.n, r.first) for r in attach_rollup(dim, roll, "store_id", {"n": 0}).collect()}
    assert got["s2"] == (0, None) and got["s1"][0] == 3


def test_anti_join_ignores_null_references(spark):
    child = spark.createDataFrame([("a", "p1"), ("b", "pX"), ("c", None)], "id string, ref string")
    parent = spark.createDataFrame([("p1",)], "key string")
    assert [r.id for r in anti_join(child, parent, "ref", "key").collect()] == ["b"]
    assert [r.id for r in check_relationship(child, "ref", parent, "key").collect()] == ["b"]


def test_group_aggregates(spark):
    df = spark.createDataFrame([("k", Decimal("1.00"), "o1", dt.datetime(2024, 1, 2)),
                                ("k", Decimal("2.00"), "o1", dt.datetime(2024, 1, 1)),
                                ("k", None, None, None), (None, Decimal("5.00"), "o9", None)],
                               "k string, v decimal(18,2), o string, t timestamp_ntz")
    assert {r.k: r["count"] for r in group_count(df, ["k"], "v").collect()} == {"k": 2, None: 1}
    assert {r.k: r.sum_v for r in group_sum(df, ["k"], "v").collect()}["k"] == Decimal("3.00")
    assert {r.k: r.avg_v for r in group_avg(df, ["k"], "v").collect()}["k"] == Decimal("1.500000")
    first_last = {r.k: (r.first, r.last) for r in group_first_last(df, ["k"], "t").collect()}
    assert first_last["k"] == (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))
    assert {r.k: r.distinct_o for r in group_count_distinct(df, ["k"], "o").collect()}["k"] == 1
    assert distinct_rows(df, ["k"]).count() == 2
    assert high_watermark(df, "t", dt.datetime(1900, 1, 1)) == dt.datetime(2024, 1, 2)
    assert high_watermark(df.where("false"), "t", dt.datetime(1900, 1, 1)) == dt.datetime(1900, 1, 1)
    assert union_distinct(df.select("k"), df.select("k")).count() == 2


def test_key_checks(spark):
    df = spark.createDataFrame([("u1", "p1"), ("u1", "p1"), ("u1", "p2"), (None, "p3"), ("u2", None)],
                               "supply_id string, product_sku string")
    got = sorted((r.problem, r.supply_id or "", r.product_sku or "", r.row_count)
                 for r in check_primary_key(df, ["supply_id", "product_sku"]).collect())
    assert got == [("null", "", "", 2), ("repeated", "u1", "p1", 2)]
    assert check_not_null(df, "supply_id").count() == 1
    assert [tuple(r) for r in check_unique(df, "supply_id").collect()] == [("u1", 3)]


def test_segments_date_keys_and_micros(spark):
    df = spark.createDataFrame([(Decimal("5000"), dt.datetime(2016, 9, 1, 7, 30))], "a decimal(28,2), t timestamp_ntz")
    r = df.select(value_segment("a").alias("s"), value_segment(F.lit(0)).alias("z"),
                  value_segment(F.lit(-1)).alias("n"), date_key(F.col("t").cast("date")).alias("k"),
                  ntz_to_micros("t").alias("us")).first()
    assert (r.s, r.z, r.n, r.k) == ("high_value", "no_orders", "no_orders", 20160901)
    assert r.us == 1472715000000000
    assert spark.range(1).select(micros_to_ntz(F.lit(r.us)).alias("t")).first().t == dt.datetime(2016, 9, 1, 7, 30)


def test_packed_identifiers_are_short_distinct_and_restored(spark):
    uuid = "00000000-0000-4000-8000-00000000002a"
    ids = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "", "p1", "x" * 15, "x" * 16, "x" * 17, "x" * 16 + "\0", "é" * 8, None]
    short = spark.createDataFrame([(i,) for i in ids], "id string").select(F.col("id").alias("was"), packed("id"))
    assert {r.was: r.id and len(r.id) for r in short.collect()}[uuid] == 16
    assert short.select("id").distinct().count() == len(ids)
    assert all(r.was == r.id for r in short.select("was", unpacked("id")).collect())
