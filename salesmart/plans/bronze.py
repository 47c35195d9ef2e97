"""Bronze layer: typed copies of the raw extracts, upserted by key.

Each bronze table keeps the raw rows one for one (no trimming, filtering or deduplication),
casts text to the bronze types (a bad value fails the load), stamps one load time per run
and merges by its key: matched keys are overwritten in full, new keys inserted, nothing is
deleted. A NULL or repeated incoming key fails the run and leaves the stored table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import bronze_projection
from ..operators.checks import check_primary_key
from ..operators.merge import LoadCounts, merge_upsert
from ..operators.projections import stamp_loaded_at
from ..session import new_run_folder, prepare
from ..sources.raw import read_raw
from ..sources.store import TableStore
from ..specs import CUSTOMERS, ITEMS, ORDERS, ORDERS_DELTA_TABLE, PRODUCTS, STORES, SUPPLIES, EntitySpec

BRONZE = "bronze"


def typed(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Raw text columns cast and renamed to the bronze columns (without the load time)."""
    return raw.select(*bronze_projection(spec))


def bronze_frame(raw: DataFrame, spec: EntitySpec, at: dt.datetime | None = None) -> DataFrame:
    """Bronze rows of one extract: typed, stamped with the run's load time."""
    return stamp_loaded_at(typed(raw, spec), at, spec.loaded_at)


def load_bronze(store: TableStore, spec: EntitySpec, raw: DataFrame, at: dt.datetime | None = None,
                full_refresh: bool = False, watermark: str | None = None, counts: LoadCounts | None = None) -> DataFrame:
    """Upsert (or, on a full refresh, replace) the bronze table of ``spec`` from ``raw``.

    With ``watermark`` naming a typed column, an upsert only takes rows strictly newer than
    the stored table's largest value of it (1900-01-01 when the table is empty, every row
    when there is no table yet). ``counts`` takes the numbers of rows for a load report.
    """
    return merge_upsert(store, BRONZE, spec.bronze_table, bronze_frame(raw, spec, at), list(spec.keys), full_refresh,
                        None if full_refresh else watermark, counts)


def bronze_customers(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return bronze_frame(raw, CUSTOMERS, at)


def bronze_orders(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return bronze_frame(raw, ORDERS, at)


def bronze_items(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return bronze_frame(raw, ITEMS, at)


def bronze_products(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return bronze_frame(raw, PRODUCTS, at)


def bronze_stores(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return bronze_frame(raw, STORES, at)


def bronze_supplies(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return bronze_frame(raw, SUPPLIES, at)


# -- raw key validation ---------------------------------------------------------------------

RAW_KEY_TABLES = [
    ("raw_customers", ["id"]), ("raw_orders", ["id"]), ("raw_items", ["id"]),
    ("raw_products", ["sku"]), ("raw_stores", ["id"]), ("raw_supplies", ["id", "sku"]),
    (ORDERS_DELTA_TABLE, ["id"]),
]


def raw_key_violations(extracts: dict[str, DataFrame]) -> DataFrame:
    """NULL and repeated key values of every raw extract; empty means all may be merged."""
    parts = []
    for table, keys in RAW_KEY_TABLES:
        if table not in extracts:
            continue
        bad = check_primary_key(extracts[table].select(*keys), keys)
        key_text = F.when(F.col("problem") == "null", F.lit(None).cast("string")).otherwise(
            F.concat_ws("|", *[F.col(k) for k in keys]))
        parts.append(bad.select(F.lit(table).alias("table_name"), key_text.alias("key_text"),
                                "problem", F.col("row_count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- jobs over a folder of raw extracts -------------------------------------------------------

def _load_job(spark: SparkSession, data_dir: str, spec: EntitySpec) -> DataFrame:
    prepare(spark)
    store = TableStore(spark, new_run_folder(spark, spec.bronze_table))
    return load_bronze(store, spec, read_raw(spark, data_dir, spec.raw_table))


def run_bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw customers into bronze customers (created on the first run, upserted later)."""
    return _load_job(spark, data_dir, CUSTOMERS)


def run_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_job(spark, data_dir, ORDERS)


def run_bronze_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_job(spark, data_dir, ITEMS)


def run_bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_job(spark, data_dir, PRODUCTS)


def run_bronze_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_job(spark, data_dir, STORES)


def run_bronze_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_job(spark, data_dir, SUPPLIES)


def run_bronze_orders_merge_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of orders, then an upsert of the re-delivered extract into the stored table."""
    prepare(spark)
    store = TableStore(spark, new_run_folder(spark, "bronze_orders_merge_delta"))
    load_bronze(store, ORDERS, read_raw(spark, data_dir, ORDERS.raw_table))
    return load_bronze(store, ORDERS, read_raw(spark, data_dir, ORDERS_DELTA_TABLE))


def watermark_merge(store: TableStore, raw_delta: DataFrame, at: dt.datetime | None = None,
                    column: str = "ordered_at") -> DataFrame:
    """Upsert only delta rows strictly newer than the stored maximum of ``column``."""
    return load_bronze(store, ORDERS, raw_delta, at, watermark=column)


def run_bronze_orders_watermark_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental order load keeping only re-delivered rows above the stored high watermark."""
    prepare(spark)
    store = TableStore(spark, new_run_folder(spark, "bronze_orders_watermark_merge"))
    load_bronze(store, ORDERS, read_raw(spark, data_dir, ORDERS.raw_table))
    return watermark_merge(store, read_raw(spark, data_dir, ORDERS_DELTA_TABLE))


def run_raw_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key problems of the raw extracts, listed before any merge."""
    prepare(spark)
    extracts = {t: read_raw(spark, data_dir, t) for t, _ in RAW_KEY_TABLES}
    return raw_key_violations(extracts)


