"""Gold layer: the star schema published from silver tables (five dimensions, three facts).

Gold tables are projections of silver ones plus surrogate keys and date keys; the only
shuffle is the distinct over observed dates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (composite_hash_key, date_key, day_name, default_if_null, hash_key,
                                 iso_weekday, month_name, to_day)
from ..operators.aggregates import union_distinct
from ..operators.projections import filter_not_null


def dim_customers(silver_customers: DataFrame) -> DataFrame:
    return silver_customers.select(
        "customer_id", "customer_name", "total_orders", "total_purchase_amount", "avg_order_amount",
        "first_order_at", "last_order_at", "customer_value_rank", "customer_segment")


def dim_dates(silver_orders: DataFrame, silver_stores: DataFrame) -> DataFrame:
    """One row per observed order date or store opening date, with calendar attributes."""
    days = union_distinct(silver_orders.select(F.col("order_date").alias("date_day")),
                          silver_stores.select(to_day("opened_at").alias("date_day")))
    d = F.col("date_day")
    return filter_not_null(days, "date_day").select(
        date_key(d).alias("date_id"), d,
        F.year(d).cast("int").alias("year_number"), F.quarter(d).cast("int").alias("quarter_number"),
        F.month(d).cast("int").alias("month_number"), F.dayofmonth(d).cast("int").alias("day_of_month"),
        iso_weekday(d).alias("day_of_week"), day_name(d).alias("day_name"), month_name(d).alias("month_name"))


def dim_product_types(silver_products: DataFrame) -> DataFrame:
    """Distinct hashed type id, type name (NULL as 'unknown') and the type's mean list price."""
    return silver_products.select(
        hash_key("product_type").alias("product_type_id"),
        default_if_null("product_type", "unknown").alias("product_type"),
        "avg_price_in_product_type").distinct()


def dim_products(silver_products: DataFrame) -> DataFrame:
    return silver_products.select(
        "product_sku", "product_name", hash_key("product_type").alias("product_type_id"), "price",
        "product_description", "total_items_sold", "total_item_revenue", "supply_count", "total_supply_cost",
        "revenue_rank_in_product_type")


def dim_stores(silver_stores: DataFrame) -> DataFrame:
    return silver_stores.select(
        "store_id", "store_name", to_day("opened_at").alias("opened_date"),
        date_key(to_day("opened_at")).alias("opened_date_id"), "tax_rate", "total_orders",
        "total_sales_amount", "avg_order_amount", "first_order_at", "last_order_at", "store_sales_rank")


def dim_supplies(silver_supplies: DataFrame) -> DataFrame:
    return silver_supplies.select(
        composite_hash_key(["supply_id", "product_sku"]).alias("supply_key"), "supply_id", "product_sku",
        "supply_name", "cost", "is_perishable", "product_name", "product_type",
        "total_supply_cost_for_product", "supply_count_for_product", "supply_cost_rank_for_product")


def fact_orders(silver_orders: DataFrame) -> DataFrame:
    return silver_orders.select(
        "order_id", "customer_id", "store_id", date_key("order_date").alias("order_date_id"), "ordered_at",
        "customer_order_number", "customer_running_purchase_amount", "previous_order_at",
        "subtotal", "tax_paid", "order_total")


def fact_order_items(silver_items: DataFrame) -> DataFrame:
    return silver_items.select(
        "item_id", "order_id", "customer_id", "product_sku", date_key(to_day("ordered_at")).alias("order_date_id"),
        "ordered_at", "item_number_in_order", "items_in_order", F.lit(1).cast("int").alias("quantity"),
        "item_price", F.col("item_price").alias("item_revenue"))


def fact_customer_products(silver_customers_products: DataFrame) -> DataFrame:
    return silver_customers_products.select(
        "customer_id", "product_sku", "total_orders_for_product", "total_purchase_amount_for_product",
        "avg_order_amount_for_product")


GOLD_TABLES = ["dim_customers", "dim_dates", "dim_product_types", "dim_products", "dim_stores", "dim_supplies",
               "fact_orders", "fact_order_items", "fact_customer_products"]


# The silver tables each gold table is published from.
SOURCES = {
    "dim_customers": {"silver_customers"}, "dim_dates": {"silver_orders", "silver_stores"},
    "dim_product_types": {"silver_products"}, "dim_products": {"silver_products"}, "dim_stores": {"silver_stores"},
    "dim_supplies": {"silver_supplies"}, "fact_orders": {"silver_orders"}, "fact_order_items": {"silver_items"},
    "fact_customer_products": {"silver_customers_products"},
}


def gold_builders(silver: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    s = silver
    return {
        "dim_customers": lambda: dim_customers(s["silver_customers"]),
        "dim_dates": lambda: dim_dates(s["silver_orders"], s["silver_stores"]),
        "dim_product_types": lambda: dim_product_types(s["silver_products"]),
        "dim_products": lambda: dim_products(s["silver_products"]),
        "dim_stores": lambda: dim_stores(s["silver_stores"]),
        "dim_supplies": lambda: dim_supplies(s["silver_supplies"]),
        "fact_orders": lambda: fact_orders(s["silver_orders"]),
        "fact_order_items": lambda: fact_order_items(s["silver_items"]),
        "fact_customer_products": lambda: fact_customer_products(s["silver_customers_products"]),
    }


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All nine gold tables from the silver tables (keyed by table name)."""
    return {name: build() for name, build in gold_builders(silver).items()}
