"""Silver layer: bronze tables joined, aggregated and ranked into analysis-ready tables.

Every function takes bronze DataFrames and returns a DataFrame; ``build_silver`` computes all
eight. Plans are written to keep shuffles few and balanced:

* facts are aggregated before they are joined to a dimension (orders per customer, items per
  product), so joins see one row per key;
* orders are enriched with their customer before items are joined to them, so the wide item
  rows are shuffled once, on ``order_id``, and the per-order window reuses that partitioning;
* windows over a customer or an order go through ``ordered_sequence`` (large keys are cut into ranges),
  global ranks through ``global_dense_rank`` (no single-partition window);
* customer-rooted lines come from one join of orders and their items, plus the customers without orders;
* identifiers cross the network packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import packed, to_day, unpacked, value_segment
from ..operators.aggregates import AVG_TYPE, exact_avg
from ..operators.joins import attach_rollup, left_lookup
from ..operators.windows import (global_dense_rank, ordered_sequence, partition_avg, partition_count,
                                 partition_dense_rank, partition_sum)

MONEY_SUM = "decimal(28,2)"


def _order_rollup(orders: DataFrame, key: str, total_name: str) -> DataFrame:
    return (orders.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_total").alias(total_name),
        exact_avg("order_total").alias("avg_order_amount"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at")))


def customer_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer with order count, spend, mean order, first and last order."""
    rollup = _order_rollup(orders.withColumn("customer_id", packed("customer_id")), "customer_id", "total_purchase_amount")
    totals = attach_rollup(customers.select(packed("customer_id"), "customer_name"), rollup, "customer_id",
                           {"total_orders": 0, "total_purchase_amount": 0, "avg_order_amount": 0})
    return totals.withColumn("customer_id", unpacked("customer_id"))


def silver_customers(customers: DataFrame, orders: DataFrame, high=5000) -> DataFrame:
    """The totals of each customer, a global dense rank of spend (1 is highest) and a value segment."""
    return rank_customers(customer_totals(customers, orders), high)


def rank_customers(totals: DataFrame, high=5000) -> DataFrame:
    ranked = global_dense_rank(totals, "total_purchase_amount", "customer_value_rank", descending=True)
    return ranked.select(
        "customer_id", "customer_name", F.col("total_orders").cast("bigint"),
        F.col("total_purchase_amount").cast(MONEY_SUM), F.col("avg_order_amount").cast("decimal(22,6)"),
        "first_order_at", "last_order_at", "customer_value_rank",
        value_segment("total_purchase_amount", high).alias("customer_segment"))


def silver_stores(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per store with its attributes, order count, sales, mean order, first and last
    order and a global dense rank of sales."""
    rollup = _order_rollup(orders, "store_id", "total_sales_amount")
    base = attach_rollup(stores.select("store_id", "store_name", "opened_at", "tax_rate"), rollup, "store_id",
                         {"total_orders": 0, "total_sales_amount": 0, "avg_order_amount": 0})
    ranked = global_dense_rank(base, "total_sales_amount", "store_sales_rank", descending=True)
    return ranked.select(
        "store_id", "store_name", "opened_at", "tax_rate", F.col("total_orders").cast("bigint"),
        F.col("total_sales_amount").cast(MONEY_SUM), F.col("avg_order_amount").cast("decimal(22,6)"),
        "first_order_at", "last_order_at", "store_sales_rank")


def silver_orders(orders: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per order with customer and store names, order date and the customer's order
    sequence number, running spend and previous order time."""
    o = orders.select("order_id", packed("customer_id"), "store_id", "ordered_at", "subtotal", "tax_paid", "order_total")
    # Number first, on the orders alone, which are read several times for it.
    o = ordered_sequence(o, ["customer_id"], ["ordered_at", "order_id"],
                         number="customer_order_number",
                         running={"customer_running_purchase_amount": "order_total"},
                         previous={"previous_order_at": "ordered_at"},
                         lookup=(customers.select(packed("customer_id"), "customer_name"), ["customer_name"]))
    o = left_lookup(o, stores, "store_id", ["store_name"])
    return o.select(
        "order_id", unpacked("customer_id"), "customer_name", "store_id", "store_name", "ordered_at",
        to_day("ordered_at").alias("order_date"), "subtotal", "tax_paid", "order_total",
        "customer_order_number", F.col("customer_running_purchase_amount").cast(MONEY_SUM),
        "previous_order_at")


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order id, customer id (both packed), order time and customer name: the order side of item lookups."""
    o = orders.select(packed("order_id"), packed("customer_id"), "ordered_at")
    return left_lookup(o, customers.select(packed("customer_id"), "customer_name"), "customer_id", ["customer_name"])


def silver_items(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per item sold with its order's customer and time, product attributes and current
    price, and its position and count within the order."""
    oc = orders_with_customers(orders, customers)
    i = items.select("item_id", packed("order_id"), "product_sku")
    i = ordered_sequence(i, ["order_id"], ["item_id"], number="item_number_in_order", size="items_in_order",
                         lookup=(oc, ["customer_id", "customer_name", "ordered_at"]))
    i = left_lookup(i, products.select("product_sku", "product_name", "product_type",
                                       F.col("price").alias("item_price")),
                    "product_sku", ["product_name", "product_type", "item_price"])
    return i.select("item_id", unpacked("order_id"), unpacked("customer_id"), "customer_name", "ordered_at", "product_sku",
                    "product_name", "product_type", "item_price", "item_number_in_order",
                    F.col("items_in_order").cast("bigint"))


def silver_products(products: DataFrame, items: DataFrame, supplies: DataFrame) -> DataFrame:
    """One row per product with units sold, revenue at current price, supply count and cost,
    the mean list price of its type and its revenue rank within the type."""
    sold = items.groupBy("product_sku").agg(F.count("item_id").alias("total_items_sold"))
    supply = supplies.groupBy("product_sku").agg(F.count("supply_id").alias("supply_count"),
                                                 F.sum("cost").alias("total_supply_cost"))
    p = products.select("product_sku", "product_name", "product_type", "price", "product_description")
    p = attach_rollup(p, sold, "product_sku", {"total_items_sold": 0})
    p = attach_rollup(p, supply, "product_sku", {"supply_count": 0, "total_supply_cost": 0})
    p = p.withColumn("total_item_revenue",
                     F.coalesce((F.col("price") * F.col("total_items_sold")).cast(MONEY_SUM),
                                F.lit(0).cast(MONEY_SUM)))
    p = partition_avg(p, ["product_type"], "price", "avg_price_in_product_type")
    p = partition_dense_rank(p, ["product_type"], [-F.col("total_item_revenue")],
                             "revenue_rank_in_product_type")
    return p.select("product_sku", "product_name", "product_type", "price", "product_description",
                    F.col("total_items_sold").cast("bigint"), "total_item_revenue",
                    F.col("supply_count").cast("bigint"), F.col("total_supply_cost").cast(MONEY_SUM),
                    "avg_price_in_product_type", "revenue_rank_in_product_type")


def silver_supplies(supplies: DataFrame, products: DataFrame) -> DataFrame:
    """One row per supply and product with product attributes, the product's total supply
    cost and count, and a cost rank within the product (equal costs ranked by supply id)."""
    s = supplies.select("supply_id", "supply_name", "cost", "is_perishable", "product_sku")
    s = left_lookup(s, products, "product_sku", ["product_name", "product_type"])
    s = partition_sum(s, ["product_sku"], "cost", "total_supply_cost_for_product")
    s = partition_count(s, ["product_sku"], "supply_count_for_product")
    s = partition_dense_rank(s, ["product_sku"],
                             [-F.col("cost"), F.col("supply_id").isNull(), F.col("supply_id")],
                             "supply_cost_rank_for_product")
    return s.select("supply_id", "supply_name", "cost", "is_perishable", "product_sku", "product_name",
                    "product_type", F.col("total_supply_cost_for_product").cast(MONEY_SUM),
                    F.col("supply_count_for_product").cast("bigint"), "supply_cost_rank_for_product")


def silver_customers_products(items: DataFrame, orders: DataFrame, customers: DataFrame,
                              products: DataFrame) -> DataFrame:
    """One row per (customer, product) bought, keys taken from the matched lookups so that
    unmatched items fall into NULL groups: distinct orders, summed and mean product price."""
    c = customers.select(packed("customer_id").alias("c_customer_id"), "customer_name")
    oc = (orders.select(packed("order_id").alias("o_order_id"), packed("customer_id"))
          .join(c, F.col("customer_id") == F.col("c_customer_id"), "left")
          .select("o_order_id", "c_customer_id", "customer_name"))
    p = products.select(F.col("product_sku").alias("p_product_sku"), "product_name", "price")
    lines = items.select(packed("order_id"), "product_sku")
    # Items without an order have nothing to look up; one task would get them all.
    placed = lines.where("order_id is not null").join(oc, F.col("order_id") == F.col("o_order_id"), "left")
    unplaced = lines.where("order_id is null").select("*", *[F.lit(None).cast(t).alias(c) for c, t in oc.dtypes])
    placed, unplaced = (part.join(p, F.col("product_sku") == F.col("p_product_sku"), "left").drop("product_sku")
                        for part in (placed, unplaced))
    group = [F.col("c_customer_id").alias("customer_id"), "customer_name",
             F.col("p_product_sku").alias("product_sku"), "product_name"]
    # First per order, where the lookup has left the items, so that no order id travels on.
    sums = [F.max(F.col("o_order_id").isNotNull().cast("int")).alias("orders"),
            F.sum("price").alias("amount"), F.count("price").alias("prices")]
    baskets = placed.groupBy("order_id", *group).agg(*sums).drop("order_id")
    amount = F.sum("amount")
    return (baskets.unionByName(unplaced.groupBy(*group).agg(*sums))
            .groupBy("customer_id", "customer_name", "product_sku", "product_name")
            .agg(F.sum("orders").alias("total_orders_for_product"),
                 amount.cast(MONEY_SUM).alias("total_purchase_amount_for_product"),
                 F.when(F.sum("prices") > 0, amount / F.sum("prices")).cast(AVG_TYPE).alias("avg_order_amount_for_product"))
            .withColumn("customer_id", unpacked("customer_id")))


def silver_customer_order_lines(customers: DataFrame, orders: DataFrame, items: DataFrame,
                                products: DataFrame) -> DataFrame:
    """Customer-rooted lines: one per item of a known customer's order, one per such order
    without items and one per customer without orders."""
    c = customers.select(packed("customer_id"), "customer_name")
    oc = orders.select(packed("order_id"), packed("customer_id"), "ordered_at").join(c, "customer_id", "inner")
    it = items.where(F.col("order_id").isNotNull()).select(packed("item_id"), packed("order_id"), "product_sku")
    # an order without items keeps one line with neither item nor product
    lines = left_lookup(oc.join(it, "order_id", "left"),
                        products.select("product_sku", "product_name", F.col("price").alias("product_price"),
                                        "product_description"),
                        "product_sku", ["product_name", "product_price", "product_description"])
    # one row per buyer: a shared account's orders would all meet in one task of the anti-join
    buyers = orders.where(F.col("customer_id").isNotNull()).select(packed("customer_id")).distinct()
    no_orders = c.join(buyers, "customer_id", "left_anti")
    lines = lines.unionByName(no_orders, allowMissingColumns=True)
    return lines.select(unpacked("item_id").alias("order_item_id"), unpacked("order_id"), unpacked("customer_id"), "product_sku",
                        "customer_name", "ordered_at", "product_name", "product_price", "product_description")


SILVER_TABLES = ["silver_customers", "silver_stores", "silver_orders", "silver_items", "silver_products",
                 "silver_supplies", "silver_customers_products", "silver_customer_order_lines"]


def silver_builders(bronze: dict[str, DataFrame], high=5000) -> dict[str, Callable[[], DataFrame]]:
    """A builder per silver table; building may run small planning jobs (quantile cuts)."""
    c, o, i = bronze["customers"], bronze["orders"], bronze["items"]
    p, s, u = bronze["products"], bronze["stores"], bronze["supplies"]
    return {
        "silver_customers": lambda: silver_customers(c, o, high),
        "silver_stores": lambda: silver_stores(s, o),
        "silver_orders": lambda: silver_orders(o, c, s),
        "silver_items": lambda: silver_items(i, o, c, p),
        "silver_products": lambda: silver_products(p, i, u),
        "silver_supplies": lambda: silver_supplies(u, p),
        "silver_customers_products": lambda: silver_customers_products(i, o, c, p),
        "silver_customer_order_lines": lambda: silver_customer_order_lines(c, o, i, p),
    }


def build_silver(bronze: dict[str, DataFrame], high=5000) -> dict[str, DataFrame]:
    """All eight silver tables from the six bronze tables (keyed by entity name)."""
    return {name: build() for name, build in silver_builders(bronze, high).items()}
