"""The batch warehouse job and the per-table jobs built on it.

``refresh_warehouse`` is the whole batch run: merge (or replace) the six bronze tables, write the
eight silver tables and from these the nine gold ones, run the 26 quality checks and store their
report. Later runs compute only what their extracts change. Each layer is written once and read
back by the next, so no plan is recomputed and lineage stays short.

The ``run_*`` functions take a folder of raw extracts, type them as the bronze layer does and
write the one table they are named after into a fresh run folder, returning it as read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import anti_join
from ..operators.merge import LoadCounts
from ..operators.projections import load_time
from ..session import new_run_folder, prepare
from ..sources.raw import read_raw
from ..sources.store import TableStore
from ..specs import ENTITIES, ORDERS_DELTA_TABLE, EntitySpec
from . import gold as G
from . import silver as S
from .bronze import BRONZE, load_bronze, typed
from .incremental import CHANGES, changed_rows, silver_updates
from .quality import quality_report

SILVER, GOLD, QUALITY = "silver", "gold", "quality"


def typed_bronze(spark: SparkSession, data_dir: str, entities: list[str]) -> dict[str, DataFrame]:
    """Bronze-typed frames of the named entities, straight from the raw extracts."""
    return {e: typed(read_raw(spark, data_dir, ENTITIES[e].raw_table), ENTITIES[e]) for e in entities}


# Independent tables of one layer are built and written by concurrent Spark jobs; small
# tables then overlap with large ones instead of leaving executors idle between jobs.
LAYER_PARALLELISM = 4


def write_layer(store: TableStore, layer: str, tables: dict[str, Callable[[], DataFrame]],
                parallelism: int = LAYER_PARALLELISM) -> dict[str, DataFrame]:
    """Build and write each table of a layer (builders run in driver threads); returns them read back."""
    def one(item):
        name, build = item
        return name, store.replace_and_read(build(), layer, name)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(one, tables.items()))


def refresh_warehouse(spark: SparkSession, raw: dict[str, DataFrame], root: str, full_refresh: bool = False,
                      at: dt.datetime | None = None, high=5000, watermarks: dict[str, str] | None = None,
                      specs: dict[str, EntitySpec] = ENTITIES) -> dict[str, DataFrame]:
    """Run the batch warehouse over raw extracts keyed by entity name.

    Missing entities keep their stored bronze table. An entity with a column in ``watermarks`` only
    takes rows newer than its stored maximum. After the first run, only what the extracts change is
    computed anew. Returns every stored table by name, plus ``quality_report`` and ``load_report``.
    """
    store = TableStore(spark, root)
    at = load_time(at)
    marks = {} if full_refresh else watermarks or {}
    before = {e: store.read_or_none(BRONZE, specs[e].bronze_table) for e in raw}
    counts = {e: LoadCounts(marks.get(e)) for e in raw}

    def bronze_table(entity: str) -> DataFrame:
        spec = specs[entity]
        if entity in raw:
            return load_bronze(store, spec, raw[entity], at, full_refresh, marks.get(entity), counts[entity])
        return store.read(BRONZE, spec.bronze_table)

    with ThreadPoolExecutor(max_workers=LAYER_PARALLELISM) as pool:
        bronze = dict(zip(specs, pool.map(bronze_table, specs)))
    report = spark.createDataFrame([(specs[e].bronze_table, *counts[e].result().values()) for e in raw], LOAD_REPORT)
    tables = {specs[e].bronze_table: df for e, df in bronze.items()}
    tables["load_report"] = store.replace_and_read(report, QUALITY, "load_report")
    if full_refresh or None in before.values() or not store.exists(QUALITY, "quality_report"):
        return {**tables, **publish(store, bronze, high)}

    def changed(entity: str) -> DataFrame:
        rows = changed_rows(before[entity], bronze[entity], specs[entity], at)
        return store.replace_and_read(rows, CHANGES, specs[entity].bronze_table)

    with ThreadPoolExecutor(max_workers=LAYER_PARALLELISM) as pool:
        changes = dict(zip(raw, pool.map(changed, raw)))
    changes = {entity: rows for entity, rows in changes.items() if not rows.isEmpty()}
    return {**tables, **publish_changes(store, bronze, changes, high)}


LOAD_REPORT = ("table_name string, watermark timestamp_ntz, delivered bigint, taken bigint, inserted bigint, "
               "updated bigint, total bigint")


def publish(store: TableStore, bronze: dict[str, DataFrame], high=5000) -> dict[str, DataFrame]:
    """Write the silver layer, the gold layer from the stored silver tables, and the quality report."""
    silver = write_layer(store, SILVER, S.silver_builders(bronze, high))
    gold = write_layer(store, GOLD, G.gold_builders(silver))
    report = store.replace_and_read(quality_report(gold), QUALITY, "quality_report")
    return {**silver, **gold, "quality_report": report}


def publish_changes(store: TableStore, bronze: dict[str, DataFrame], changes: dict[str, DataFrame],
                    high=5000) -> dict[str, DataFrame]:
    """As ``publish``, but only what the changed rows of each entity affect is computed and written."""
    updated = write_layer(store, SILVER, silver_updates(store, SILVER, bronze, changes, high))
    silver = {name: updated[name] if name in updated else store.read(SILVER, name) for name in S.SILVER_TABLES}
    stale = {name: build for name, build in G.gold_builders(silver).items() if G.SOURCES[name] & set(updated)}
    published = write_layer(store, GOLD, stale)
    gold = {name: published[name] if name in published else store.read(GOLD, name) for name in G.GOLD_TABLES}
    report = quality_report(gold, set(published), store.read(QUALITY, "quality_report"))
    return {**silver, **gold, "quality_report": store.replace_and_read(report, QUALITY, "quality_report")}


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six raw extracts of a folder, keyed by entity name, as ``refresh_warehouse`` takes them."""
    return {e: read_raw(spark, data_dir, spec.raw_table) for e, spec in ENTITIES.items()}


def run_refresh_warehouse_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh from all raw extracts; returns the stored quality report."""
    prepare(spark)
    root = new_run_folder(spark, "warehouse")
    return refresh_warehouse(spark, read_extracts(spark, data_dir), root, full_refresh=True)["quality_report"]


def run_refresh_warehouse_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full run, then a second run that upserts the re-delivered orders; returns fact_orders."""
    prepare(spark)
    root = new_run_folder(spark, "warehouse")
    refresh_warehouse(spark, read_extracts(spark, data_dir), root, full_refresh=True)
    delta = {"orders": read_raw(spark, data_dir, ORDERS_DELTA_TABLE)}
    return refresh_warehouse(spark, delta, root, full_refresh=False)["fact_orders"]


# -- single-table jobs -------------------------------------------------------------------------

def _write_one(spark: SparkSession, layer: str, name: str, df: DataFrame) -> DataFrame:
    store = TableStore(spark, new_run_folder(spark, name))
    return store.replace_and_read(df, layer, name)


def _silver(spark: SparkSession, data_dir: str, name: str, build, entities: list[str]) -> DataFrame:
    prepare(spark)
    b = typed_bronze(spark, data_dir, entities)
    return _write_one(spark, SILVER, name, build(b))


def run_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "silver_customers",
                   lambda b: S.silver_customers(b["customers"], b["orders"]), ["customers", "orders"])


def run_silver_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "silver_stores",
                   lambda b: S.silver_stores(b["stores"], b["orders"]), ["stores", "orders"])


def run_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "silver_orders",
                   lambda b: S.silver_orders(b["orders"], b["customers"], b["stores"]),
                   ["orders", "customers", "stores"])


def run_silver_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "silver_items",
                   lambda b: S.silver_items(b["items"], b["orders"], b["customers"], b["products"]),
                   ["items", "orders", "customers", "products"])


def run_silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "silver_products",
                   lambda b: S.silver_products(b["products"], b["items"], b["supplies"]),
                   ["products", "items", "supplies"])


def run_silver_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "silver_supplies",
                   lambda b: S.silver_supplies(b["supplies"], b["products"]), ["supplies", "products"])


def run_silver_customers_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "silver_customers_products",
                   lambda b: S.silver_customers_products(b["items"], b["orders"], b["customers"], b["products"]),
                   ["items", "orders", "customers", "products"])


def run_silver_customer_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "silver_customer_order_lines",
                   lambda b: S.silver_customer_order_lines(b["customers"], b["orders"], b["items"], b["products"]),
                   ["customers", "orders", "items", "products"])


def _gold(spark: SparkSession, data_dir: str, name: str, build, entities: list[str]) -> DataFrame:
    prepare(spark)
    b = typed_bronze(spark, data_dir, entities)
    return _write_one(spark, GOLD, name, build(b))


def run_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir, "dim_customers",
                 lambda b: G.dim_customers(S.silver_customers(b["customers"], b["orders"])),
                 ["customers", "orders"])


def run_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    def build(b):
        orders = b["orders"].select(F.col("ordered_at").cast("date").alias("order_date"))
        return G.dim_dates(orders, b["stores"])
    return _gold(spark, data_dir, "dim_dates", build, ["orders", "stores"])


def run_dim_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir, "dim_product_types",
                 lambda b: G.dim_product_types(S.silver_products(b["products"], b["items"], b["supplies"])),
                 ["products", "items", "supplies"])


def run_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir, "dim_products",
                 lambda b: G.dim_products(S.silver_products(b["products"], b["items"], b["supplies"])),
                 ["products", "items", "supplies"])


def run_dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir, "dim_stores",
                 lambda b: G.dim_stores(S.silver_stores(b["stores"], b["orders"])), ["stores", "orders"])


def run_dim_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir, "dim_supplies",
                 lambda b: G.dim_supplies(S.silver_supplies(b["supplies"], b["products"])),
                 ["supplies", "products"])


def run_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir, "fact_orders",
                 lambda b: G.fact_orders(S.silver_orders(b["orders"], b["customers"], b["stores"])),
                 ["orders", "customers", "stores"])


def run_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir, "fact_order_items",
                 lambda b: G.fact_order_items(S.silver_items(b["items"], b["orders"], b["customers"], b["products"])),
                 ["items", "orders", "customers", "products"])


def run_fact_customer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir, "fact_customer_products",
                 lambda b: G.fact_customer_products(
                     S.silver_customers_products(b["items"], b["orders"], b["customers"], b["products"])),
                 ["items", "orders", "customers", "products"])


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the silver and gold tables from the typed extracts, then run the 26
    checks over the stored gold tables."""
    prepare(spark)
    store = TableStore(spark, new_run_folder(spark, "quality_report"))
    return publish(store, typed_bronze(spark, data_dir, list(ENTITIES)))["quality_report"]


# -- orphan quarantine -----------------------------------------------------------------------

ORPHAN_RELATIONS = [
    # relation, child entity, child key expression, reference column, parent entity, parent key
    ("order_customer", "orders", ["order_id"], "customer_id", "customers", "customer_id"),
    ("order_store", "orders", ["order_id"], "store_id", "stores", "store_id"),
    ("item_order", "items", ["item_id"], "order_id", "orders", "order_id"),
    ("item_product", "items", ["item_id"], "product_sku", "products", "product_sku"),
    ("supply_product", "supplies", ["supply_id", "product_sku"], "product_sku", "products", "product_sku"),
]


def orphan_rows(bronze: dict[str, DataFrame]) -> DataFrame:
    """Typed rows whose non-NULL reference matches no parent key, one row per relation and child."""
    parts = []
    for relation, child, key_cols, ref, parent, pkey in ORPHAN_RELATIONS:
        ref_alias = "__ref"
        c = bronze[child].select(*[F.col(k) for k in key_cols], F.col(ref).alias(ref_alias))
        missing = anti_join(c, bronze[parent].select(pkey), ref_alias, pkey)
        parts.append(missing.select(F.lit(relation).alias("relation"),
                                    F.concat_ws("|", *[F.col(k) for k in key_cols]).alias("child_key"),
                                    F.col(ref_alias).alias("missing_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of orphan references, written before silver is built."""
    prepare(spark)
    b = typed_bronze(spark, data_dir, list(ENTITIES))
    return _write_one(spark, "quarantine", "orphan_rows", orphan_rows(b))
