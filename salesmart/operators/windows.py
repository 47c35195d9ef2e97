"""Window operators with skew-safe plans.

A plain ``Window.partitionBy(k)`` sends every row of a key to one task, and a window without
a partition runs in a single task. The warehouse has both shapes (a guest account holding a
large share of all orders; ranks over all customers), so the operators here split the work:

* ``ordered_sequence`` numbers rows, keeps running sums and neighbouring values per key. All rows
  are sorted by key and order and cut into ranges of about equal size; each range is scanned in
  its own task, and what a key's earlier ranges add up to is carried over afterwards.
* ``partition_dense_rank`` numbers the distinct values of each key in the same way.
* ``global_dense_rank`` ranks distinct values inside value-range buckets cut at approximate
  quantiles, then adds the number of distinct values in earlier buckets. Equal values share
  a bucket, so the rank is exact.
* ``top_k_dense_rank`` keeps the k best distinct values per key from salted sub-groups first,
  so a hot key is ranked from at most ``k * salt`` candidates.

Ordering follows the warehouse rules: ascending puts NULL last, descending puts NULL first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .joins import left_lookup

# Sampled rows per range, which place its bounds.
SAMPLES_PER_RANGE = 64


def _sort_key(order_by: list[str]) -> Column:
    """Struct that sorts like ``order_by`` ascending with NULL last."""
    parts = []
    for c in order_by:
        parts += [F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}")]
    return F.struct(*parts)


def ordered_sequence(df: DataFrame, partition_by: list[str], order_by: list[str],
                     number: str | None = None, running: dict[str, str] | None = None,
                     previous: dict[str, str] | None = None, following: dict[str, str] | None = None,
                     size: str | None = None, highest: dict[str, str] | None = None,
                     lookup: tuple[DataFrame, list[str]] | None = None, ranges: int | None = None) -> DataFrame:
    """Per partition key, in ``order_by`` order (ascending, NULL last):

    ``number`` is the position from 1; ``size`` is the number of rows of the key; each
    ``running[out]`` is the sum of non-NULL values of the column up to and including the row (NULL
    while all are NULL); each ``previous[out]`` and ``following[out]`` is the value of the column on
    the row before and after (NULL where there is none); each ``highest[out]`` is the largest
    non-NULL value up to and including the row. NULL partition keys form one group. The result has
    the input rows plus those columns.

    ``lookup`` is a table with the partition keys and the columns to take from it, as ``left_lookup``
    does. It meets the numbered rows where they are, so they cross the network once for both.

    The rows are cut into ``ranges`` ranges, by default one per shuffle partition. ``df`` is read
    several times, so store it first if it takes long to compute.
    """
    running, previous, following, highest = running or {}, previous or {}, following or {}, highest or {}
    keyed = df.withColumn("__k", _sort_key(order_by))
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(keyed, partition_by, ranges)
    cut = _cut_ranges(keyed, partition_by, ranges, bounds)

    # Within a range, and over the earlier, later or all ranges of a key that is cut.
    rows = Window.partitionBy(*partition_by, "__range").orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    upto = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = Window.partitionBy(*partition_by).orderBy("__range")
    before = parts.rowsBetween(Window.unboundedPreceding, -1)
    scans: dict[str, Column] = {}
    totals: dict[str, Column] = {}
    carried: dict[str, Column] = {}
    outs: dict[str, Column] = {}

    def add(out: str, scan: Column, total: Column, carry, joined) -> None:
        at = len(outs)
        scans[f"__s{at}"], totals[f"__t{at}"], carried[f"__c{at}"] = scan, total, carry(F.col(f"__t{at}"))
        outs[out] = joined(F.col(f"__s{at}"), F.col(f"__c{at}"))

    def added(here: Column, earlier: Column) -> Column:
        return F.coalesce(here + earlier, here, earlier)

    if number:
        add(number, F.row_number().over(rows).cast("bigint"), F.count(F.lit(1)), lambda t: F.sum(t).over(before), added)
    for out, c in running.items():
        kind = df.select(F.sum(c)).schema[0].dataType
        add(out, F.sum(c).over(upto), F.sum(c), lambda t: F.sum(t).over(before),
            lambda here, earlier, kind=kind: added(here, earlier).cast(kind))
    for out, c in highest.items():
        add(out, F.max(c).over(upto), F.max(c), lambda t: F.max(t).over(before), F.greatest)
    if previous:
        scans["__has_before"] = F.lag(F.lit(True), 1, False).over(rows)
    for out, c in previous.items():
        add(out, F.lag(c).over(rows), F.max_by(c, "__k"), lambda t: F.lag(t).over(parts),
            lambda here, earlier: F.when(F.col("__has_before"), here).otherwise(earlier))
    if following:
        scans["__has_after"] = F.lead(F.lit(True), 1, False).over(rows)
    for out, c in following.items():
        add(out, F.lead(c).over(rows), F.min_by(c, "__k"), lambda t: F.lead(t).over(parts),
            lambda here, later: F.when(F.col("__has_after"), here).otherwise(later))
    if size:
        add(size, F.count(F.lit(1)).over(Window.partitionBy(*partition_by, "__range")), F.count(F.lit(1)),
            lambda t: F.sum(t).over(Window.partitionBy(*partition_by)), lambda here, whole: F.coalesce(whole, here))

    # At most two rows per bound: a key is cut into one range more than it has bounds.
    sums = cut.where("__cut").groupBy(*partition_by, "__range").agg(*[v.alias(k) for k, v in totals.items()])
    carry = sums.select(*partition_by, "__range", *[v.alias(k) for k, v in carried.items()])
    joined = _join_bounded(cut.withColumns(scans), carry, [*partition_by, "__range"])
    found: list[str] = []
    if lookup:
        other, found = lookup
        # one copy for each range of a key
        last = F.when(F.col("__bounds").isNotNull(), F.size("__bounds")).otherwise(0)
        copies = _join_bounded(other.select(*partition_by, *found), bounds, partition_by).select(
            *partition_by, *found, F.explode(F.sequence(F.lit(0), last)).alias("__range"))
        joined = left_lookup(joined, copies, [*partition_by, "__range"], found)
    return joined.select(*df.columns, *found, *[v.alias(k) for k, v in outs.items()])


def _range_bounds(df: DataFrame, partition_by: list[str], ranges: int) -> DataFrame:
    """The bounds between the ranges of each key that is cut, as a sorted list of ``__k``.

    Bounds are rows of a sample sorted by key and ``__k``, evenly spaced. The sample is chosen by a
    hash of the row, so that every computation of the plan, also after a lost task, cuts at the same rows.
    """
    share = min(1.0, ranges * SAMPLES_PER_RANGE / max(df.count(), 1))
    mixed = F.pmod(F.xxhash64(*partition_by, "__k"), F.lit(1 << 40))
    sample = df.where(mixed < int(share * (1 << 40))).select(*partition_by, "__k")
    # one short sorted list, whose length depends on the number of ranges only
    chosen = sample.agg(F.sort_array(F.collect_list(F.struct(*partition_by, "__k"))).alias("__rows"))
    every = F.filter("__rows", lambda _, at: at % SAMPLES_PER_RANGE == SAMPLES_PER_RANGE - 1)
    return chosen.select(F.inline(every)).groupBy(*partition_by).agg(F.sort_array(F.collect_set("__k")).alias("__bounds"))


def _cut_ranges(df: DataFrame, partition_by: list[str], ranges: int, bounds: DataFrame | None = None) -> DataFrame:
    """Add ``__range``, which numbers the ranges of a key in the order of ``__k``, and ``__cut``.

    A key without a bound among its rows lies in one range and is not ``__cut``. ``bounds`` are
    those of ``_range_bounds``, if already known.
    """
    bounds = _range_bounds(df, partition_by, ranges) if bounds is None else bounds
    return (_join_bounded(df, bounds, partition_by)
            .withColumn("__cut", F.col("__bounds").isNotNull())
            .withColumn("__range", F.when(F.col("__cut"), F.size(F.filter("__bounds", lambda b: b < F.col("__k")))).otherwise(0))
            .drop("__bounds"))


def _join_bounded(df: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a table whose size is bounded by the number of ranges; keys match NULL-safely."""
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return df.join(F.broadcast(renamed), on=cond, how="left").drop(*[f"__r_{k}" for k in keys])


def global_dense_rank(df: DataFrame, value: str, rank: str, descending: bool = True,
                      buckets: int | None = None, materialize: bool = True) -> DataFrame:
    """Dense rank of ``value`` over all rows (equal values share a rank, no gaps).

    Descending puts NULL first, ascending puts it last. Distinct values are bucketed by
    approximate quantiles and ranked per bucket in parallel; bucket offsets are exact counts.
    Cutting the buckets needs one pass before the ranking pass, so with ``materialize`` the
    input is first checkpointed to the shared checkpoint folder and its upstream work (an
    aggregate over all orders, say) runs once.
    """
    spark = df.sparkSession
    if materialize:
        checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    nb = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(F.col(value).alias("__v")).distinct()
    bounds: list[float] = []
    if nb > 1:
        probs = [i / nb for i in range(1, nb)]
        bounds = sorted(set(vals.where(F.col("__v").isNotNull())
                            .select(F.col("__v").cast("double").alias("__v"))
                            .approxQuantile("__v", probs, min(0.001, 0.5 / nb))))
    vd = F.col("__v").cast("double")
    if bounds:
        bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < vd))
    else:
        bucket = F.lit(0)
    null_bucket = len(bounds) + 1
    vals = vals.withColumn("__b", F.when(F.col("__v").isNull(), F.lit(null_bucket)).otherwise(bucket))
    # Distinct values in the buckets ranked before each bucket: a window over at most
    # ``nb + 1`` bucket rows, broadcast back (its size is bounded by the bucket count).
    sizes = vals.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    order = F.col("__b").desc() if descending else F.col("__b").asc()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    direction = F.col("__v").desc_nulls_first() if descending else F.col("__v").asc_nulls_last()
    local = F.dense_rank().over(Window.partitionBy("__b").orderBy(direction))
    ranks = (vals.withColumn("__local", local).join(F.broadcast(offsets), "__b")
             .select("__v", (F.col("__local") + F.col("__off")).cast("bigint").alias(rank)))
    return df.join(ranks, on=df[value].eqNullSafe(ranks["__v"]), how="left").drop("__v")


def partition_dense_rank(df: DataFrame, partition_by: list[str], order_by: list[Column], rank: str,
                         ranges: int | None = None) -> DataFrame:
    """Dense rank within each partition key, by ``order_by`` ascending with NULL first.

    Distinct values are numbered, in ranges of about equal size however large a key is, and joined
    back. The input is first checkpointed to the shared checkpoint folder, so that its upstream
    work runs once.
    """
    checkpoint_dir(df.sparkSession)
    valued = df.withColumn("__v", F.struct(*[c.alias(f"v{i}") for i, c in enumerate(order_by)])).checkpoint()
    values = valued.select(*partition_by, "__v").distinct()
    ranks = ordered_sequence(values, partition_by, ["__v"], number=rank, ranges=ranges)
    return _null_safe_attach(valued, ranks, [*partition_by, "__v"]).drop("__v")


def top_k_dense_rank(df: DataFrame, partition_by: list[str], value: str, k: int, rank: str,
                     salt: int | None = None) -> DataFrame:
    """Rows whose ``value`` is among the ``k`` highest distinct values of their partition key,
    with its dense rank (descending). NULL values are not ranked.

    Candidates come from ``salt`` hash sub-groups of each key (by default one per shuffle
    partition), so a hot key is ranked from at most ``k * salt`` distinct values instead of all
    of its rows.
    """
    salt = salt or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vals = df.where(F.col(value).isNotNull()).select(*partition_by, value).distinct()
    salted = vals.withColumn("__salt", F.pmod(F.xxhash64(F.col(value)), F.lit(salt)))
    w_local = Window.partitionBy(*partition_by, "__salt").orderBy(F.col(value).desc())
    cands = (salted.withColumn("__lr", F.dense_rank().over(w_local)).where(F.col("__lr") <= k)
             .select(*partition_by, value))
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc())
    top = cands.withColumn(rank, F.dense_rank().over(w).cast("bigint")).where(F.col(rank) <= k)
    return df.join(top, on=partition_by + [value], how="inner")


def partition_count(df: DataFrame, partition_by: list[str], alias: str) -> DataFrame:
    """Row count of each row's group, by aggregate and join rather than an unbounded window."""
    counts = df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias(alias))
    return _null_safe_attach(df, counts, partition_by)


def partition_sum(df: DataFrame, partition_by: list[str], column: str, alias: str) -> DataFrame:
    sums = df.groupBy(*partition_by).agg(F.sum(column).alias(alias))
    return _null_safe_attach(df, sums, partition_by)


def partition_avg(df: DataFrame, partition_by: list[str], column: str, alias: str) -> DataFrame:
    from .aggregates import exact_avg
    avgs = df.groupBy(*partition_by).agg(exact_avg(column).alias(alias))
    return _null_safe_attach(df, avgs, partition_by)


def _null_safe_attach(df: DataFrame, agg: DataFrame, keys: list[str]) -> DataFrame:
    renamed = agg
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__a_{k}")
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(renamed[f"__a_{k}"])
        cond = term if cond is None else cond & term
    return df.join(renamed, on=cond, how="left").drop(*[f"__a_{k}" for k in keys])
