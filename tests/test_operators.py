"""Operator behaviour: keyed merges, the watermark filter, and the skew-safe window plans
checked against the plain single-window computation on data with a hot key."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.functions.columns import composite_hash_key, day_name, hash_key, iso_weekday, month_name
from salesmart.operators.joins import left_lookup
from salesmart.operators.windows import _cut_ranges, global_dense_rank, ordered_sequence, partition_dense_rank, top_k_dense_rank
from salesmart.sources.store import TableStore


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _skewed(spark, n=600, seed=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.5 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 20)}")
        ts = None if rnd.random() < 0.05 else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 300))
        amount = None if rnd.random() < 0.1 else rnd.randint(0, 50)
        data.append((key, f"id{i:05d}", ts, amount))
    return spark.createDataFrame(data, "key string, id string, ts timestamp_ntz, amount int")


@pytest.mark.parametrize("ranges", [1, 8, 40])
def test_ordered_sequence_matches_plain_windows(spark, ranges):
    df = _skewed(spark)
    split = ordered_sequence(df, ["key"], ["ts", "id"], number="n", running={"run": "amount"}, previous={"prev": "ts", "one": "amount"},
                             following={"next": "amount"}, highest={"top": "amount"}, size="size", ranges=ranges)
    sizes = {r.key: r["count"] for r in df.groupBy("key").count().collect()}
    assert all(r.size == sizes[r.key] for r in split.collect())
    w = Window.partitionBy("key").orderBy(F.col("ts").asc_nulls_last(), "id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = df.select("id", F.row_number().over(w).alias("n"), F.sum("amount").over(upto).alias("run"), F.lag("ts").over(w).alias("prev"),
                      F.lag("amount").over(w).alias("one"), F.lead("amount").over(w).alias("next"), F.max("amount").over(upto).alias("top"))
    names = ["id", "n", "run", "prev", "one", "next", "top"]
    assert {r.id: tuple(r[c] for c in names) for r in split.collect()} == {r.id: tuple(r) for r in plain.collect()}
    assert split.count() == df.count() and split.columns == [*df.columns, "n", "run", "top", "prev", "one", "next", "size"]


def test_lookup_meets_numbered_rows_without_moving_them_again(spark):
    df = _skewed(spark)
    names = spark.createDataFrame([("hot", "a"), ("k1", "b"), ("k1", "c"), (None, "d")], "key string, name string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = ordered_sequence(df, ["key"], ["ts", "id"], number="n", lookup=(names, ["name"]), ranges=8)
        got_rows = {(r.id, r.n, r.name) for r in got.collect()}
        plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    w = Window.partitionBy("key").orderBy(F.col("ts").asc_nulls_last(), "id")
    plain = left_lookup(df.withColumn("n", F.row_number().over(w)), names, "key", ["name"])
    assert got_rows == {(r.id, r.n, r.name) for r in plain.collect()} and got.count() == plain.count()
    # the rows once, the names once, and twice the few totals of cut keys
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 4


def test_large_keys_are_cut_into_even_ranges(spark):
    df = spark.range(20_000).selectExpr("if(id % 3 = 0, 'hot', string(id % 500)) key", "id % 7000 v", "id")
    cut = _cut_ranges(df.withColumn("__k", F.struct("v", "id")), ["key"], 16)
    sizes = {(r.key, r["__range"]): r["count"] for r in cut.groupBy("key", "__range").count().collect()}
    assert max(sizes.values()) < 3 * 20_000 / 16 and sum(sizes.values()) == 20_000
    assert 4 <= sum(key == "hot" for key, _ in sizes) <= 8


def test_rank_within_a_group_matches_plain_window(spark):
    rnd = random.Random(11)
    data = [(rnd.choice(["hot", "hot", "cold", None]), f"i{i}", rnd.choice([None, 0, 0, rnd.randint(-90, 90)])) for i in range(900)]
    df = spark.createDataFrame(data, "kind string, id string, v int")
    got = partition_dense_rank(df, ["kind"], [-F.col("v")], "r", ranges=12)
    expected = df.withColumn("r", F.dense_rank().over(Window.partitionBy("kind").orderBy(F.col("v").desc_nulls_first())))
    assert {r.id: r.r for r in got.collect()} == {r.id: r.r for r in expected.collect()} and got.count() == 900


def test_global_dense_rank_matches_plain_window(spark):
    rnd = random.Random(3)
    vals = [0] * 300 + [rnd.randint(1, 80) for _ in range(300)] + [None] * 5
    df = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(vals)], "id string, v int")
    got = global_dense_rank(df, "v", "r", descending=True, buckets=5)
    expected = df.select("id", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_first())).alias("r"))
    assert rows(got, "id", "r") == rows(expected, "id", "r")
    asc = global_dense_rank(df, "v", "r", descending=False, buckets=3)
    expected_asc = df.select("id", F.dense_rank().over(Window.orderBy(F.col("v").asc_nulls_last())).alias("r"))
    assert rows(asc, "id", "r") == rows(expected_asc, "id", "r")


def test_top_k_dense_rank_matches_plain_window(spark):
    rnd = random.Random(5)
    data = [("hot" if rnd.random() < 0.6 else f"s{rnd.randint(0, 4)}", f"c{i}", rnd.randint(0, 40)) for i in range(500)]
    df = spark.createDataFrame(data, "store string, cust string, spend int")
    got = top_k_dense_rank(df, ["store"], "spend", 5, "r", salt=4)
    w = Window.partitionBy("store").orderBy(F.col("spend").desc())
    expected = df.withColumn("r", F.dense_rank().over(w)).where("r <= 5")
    assert rows(got, "store", "cust", "r") == rows(expected, "store", "cust", "r")


def test_calendar_and_hash_functions(spark):
    df = spark.createDataFrame([(dt.date(2017, 3, 12), None, "a", None)], "d date, t string, x string, y string")
    r = df.select(iso_weekday("d").alias("w"), day_name("d").alias("dn"), month_name("d").alias("mn"),
                  hash_key("t").alias("h"), composite_hash_key(["x", "y"]).alias("c")).first()
    assert (r.w, r.dn, r.mn) == (7, "Sunday   ", "March    ")
    assert r.h == "ad921d60486366258809553a3db49a4a"
    import hashlib
    assert r.c == hashlib.md5(b"a|").hexdigest()
