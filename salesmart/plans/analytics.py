"""Analytical reports over the typed sales tables.

Each report aggregates before it joins wherever the grain allows (items per order and
product before the order lookup; distinct customer-months before cohort assignment), so
the hot store, the guest account and the best-selling SKU are reduced by map-side partial
aggregation instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import month_start, to_day, value_segment
from ..operators.joins import left_lookup
from ..operators.windows import ordered_sequence, top_k_dense_rank
from ..session import prepare
from . import silver as S
from .warehouse import typed_bronze

MONEY_SUM = "decimal(28,2)"


def _zero():
    return F.lit(0).cast(MONEY_SUM)

# Relative standard error of the distinct-buyer sketch (1% keeps estimates well inside 10%).
BUYERS_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def daily_store_sales(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store and calendar day: orders, sales and distinct customers."""
    daily = (orders.where(F.col("ordered_at").isNotNull())
             .groupBy("store_id", to_day("ordered_at").alias("order_date"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast(MONEY_SUM).alias("sales"),
                  F.count_distinct("customer_id").alias("customers")))
    out = left_lookup(daily, stores, "store_id", ["store_name"])
    return out.select("store_id", "order_date", "store_name", "orders", "sales", "customers")


def _items_priced(items: DataFrame, products: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Items with their product's current price (and other product columns)."""
    cols = ["price"] + (extra or [])
    return left_lookup(items.select("item_id", "order_id", "product_sku"), products, "product_sku", cols)


def monthly_type_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and revenue at current price per product type and calendar month."""
    priced = _items_priced(items, products, ["product_type"])
    per_order = (priced.where(F.col("order_id").isNotNull())
                 .groupBy("order_id", F.coalesce("product_type", F.lit("unknown")).alias("product_type"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev")))
    months = orders.where(F.col("ordered_at").isNotNull()).select("order_id", month_start("ordered_at").alias("month"))
    return (per_order.join(months, "order_id", "inner").groupBy("product_type", "month")
            .agg(F.sum("n").cast("bigint").alias("items_sold"), F.sum("rev").cast(MONEY_SUM).alias("revenue")))


def units_sold(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units of each product sold per store and month; items without a dated order are left out."""
    per_order = items.where(F.col("order_id").isNotNull()).groupBy("order_id", "product_sku").agg(F.count(F.lit(1)).alias("n"))
    dated = orders.where(F.col("ordered_at").isNotNull()).select("order_id", "store_id", month_start("ordered_at").alias("month"))
    return (per_order.join(dated, "order_id").groupBy("store_id", "month", "product_sku")
            .agg(F.sum("n").cast("bigint").alias("units")))


def monthly_store_profit(items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame) -> DataFrame:
    """Per store and month, revenue at current prices, cost of the supplies used, and gross profit."""
    costs = supplies.groupBy("product_sku").agg(F.sum("cost").alias("unit_cost"))
    sold = left_lookup(units_sold(items, orders), products, "product_sku", ["price"])
    sold = left_lookup(sold, costs, "product_sku", ["unit_cost"])
    totals = sold.groupBy("store_id", "month").agg(
        F.sum("units").alias("items_sold"),
        F.coalesce(F.sum(F.col("price") * F.col("units")).cast(MONEY_SUM), _zero()).alias("revenue"),
        F.coalesce(F.sum(F.col("unit_cost") * F.col("units")).cast(MONEY_SUM), _zero()).alias("supply_cost"))
    profit = (F.col("revenue") - F.col("supply_cost")).cast("decimal(29,2)")
    ratio = F.try_divide(profit.cast("double"), F.col("revenue").cast("double"))
    return totals.select("*", profit.alias("gross_profit"), ratio.alias("margin_ratio"))


def monthly_supply_demand(items: DataFrame, orders: DataFrame, supplies: DataFrame) -> DataFrame:
    """Per store, supply and month, the units that the items sold used up and their cost.

    Products and supplies meet once both are counted per product, so no item is multiplied.
    """
    parts = supplies.groupBy("product_sku", "supply_id").agg(F.count(F.lit(1)).alias("per_item"), F.sum("cost").alias("unit_cost"))
    used = units_sold(items, orders).join(parts, "product_sku")
    return used.groupBy("store_id", "supply_id", "month").agg(
        F.sum(F.col("units") * F.col("per_item")).alias("units_used"),
        F.coalesce(F.sum(F.col("unit_cost") * F.col("units")).cast(MONEY_SUM), _zero()).alias("total_cost"))


def customer_segment_summary(totals: DataFrame, high=5000) -> DataFrame:
    """Customers, their orders and spend per value segment, from the totals of each customer."""
    segment = value_segment("total_purchase_amount", high).alias("customer_segment")
    return totals.groupBy(segment).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_orders").cast("bigint").alias("orders"),
        F.sum("total_purchase_amount").cast("decimal(38,2)").alias("total_purchase_amount"))


def top_customers_per_store(orders: DataFrame, k: int = 5) -> DataFrame:
    """Each store's customers whose spend has dense rank <= k within the store."""
    pairs = (orders.where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("store_id", "customer_id")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast(MONEY_SUM).alias("spend"))
             .where(F.col("spend").isNotNull()))
    top = top_k_dense_rank(pairs, ["store_id"], "spend", k, "store_rank")
    return top.select("store_id", "customer_id", "orders", "spend", "store_rank")


def top_products_per_type(silver_products: DataFrame, k: int = 3) -> DataFrame:
    return silver_products.where(F.col("revenue_rank_in_product_type") <= k).select(
        "product_type", "product_sku", "total_items_sold", "total_item_revenue", "revenue_rank_in_product_type")


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Per repeat customer: number of gaps between consecutive orders, mean and longest in days."""
    o = orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull()).select(
        "customer_id", "order_id", "ordered_at")
    seq = ordered_sequence(o, ["customer_id"], ["ordered_at", "order_id"], previous={"prev_at": "ordered_at"})
    day = 86_400_000_000.0
    gaps = seq.where(F.col("prev_at").isNotNull()).select(
        "customer_id", "ordered_at", (F.timestamp_diff("MICROSECOND", F.col("prev_at"), F.col("ordered_at")) / day)
        .alias("gap"), F.col("prev_at"))
    # The mean of consecutive gaps telescopes to (last - first) / (orders - 1): exact and
    # independent of summation order.
    per = gaps.groupBy("customer_id").agg(F.count(F.lit(1)).alias("gap_count"), F.max("gap").alias("max_gap_days"),
                                          F.min("prev_at").alias("first_at"), F.max("ordered_at").alias("last_at"))
    span = F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col("last_at")) / day
    return per.select("customer_id", "gap_count", (span / F.col("gap_count")).alias("mean_gap_days"), "max_gap_days")


def basket_size_histogram(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Number of orders per basket size, orders without items counted at size 0."""
    sizes = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    per_order = orders.select("order_id").join(sizes, "order_id", "left").select(
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))
    return per_order.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))


def product_pair_counts(items: DataFrame, min_baskets: int = 2) -> DataFrame:
    """For each pair of different SKUs (sku_a < sku_b) the number of baskets holding both."""
    basket = items.where(F.col("order_id").isNotNull() & F.col("product_sku").isNotNull()).select(
        "order_id", "product_sku").distinct()
    a = basket.select("order_id", F.col("product_sku").alias("sku_a"))
    b = basket.select("order_id", F.col("product_sku").alias("sku_b"))
    pairs = a.join(b, "order_id").where(F.col("sku_a") < F.col("sku_b"))
    return (pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("baskets"))
            .where(F.col("baskets") >= min_baskets))


def product_margin(silver_products: DataFrame) -> DataFrame:
    """List price less summed supply cost, as an amount and as a share of price."""
    margin = (F.col("price") - F.col("total_supply_cost")).cast("decimal(29,2)")
    return silver_products.select(
        "product_sku", "price", "total_supply_cost", margin.alias("unit_margin"),
        F.when(F.col("price").isNull() | (F.col("price") == 0), F.lit(None).cast("double"))
        .otherwise(margin.cast("double") / F.col("price").cast("double")).alias("margin_ratio"))


def perishable_skus(supplies: DataFrame) -> DataFrame:
    """SKUs that need at least one perishable supply."""
    return supplies.where(F.col("is_perishable")).select("product_sku").distinct()


def perishable_revenue_by_month(items: DataFrame, orders: DataFrame, products: DataFrame,
                                supplies: DataFrame) -> DataFrame:
    """Per month, all items and revenue beside those of products with perishable supplies."""
    flags = perishable_skus(supplies).withColumn("perishable", F.lit(True))
    priced = left_lookup(_items_priced(items, products), flags, "product_sku", ["perishable"])
    per_order = (priced.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev"),
        F.count_if(F.coalesce("perishable", F.lit(False))).alias("pn"),
        F.sum(F.when(F.col("perishable"), F.col("price"))).alias("prev")))
    months = orders.where(F.col("ordered_at").isNotNull()).select("order_id", month_start("ordered_at").alias("month"))
    return (per_order.join(months, "order_id", "inner").groupBy("month").agg(
        F.sum("n").cast("bigint").alias("all_items"), F.coalesce(F.sum("rev").cast(MONEY_SUM), _zero()).alias("all_revenue"),
        F.sum("pn").cast("bigint").alias("perishable_items"),
        F.coalesce(F.sum("prev").cast(MONEY_SUM), _zero()).alias("perishable_revenue")))


def supply_usage(supplies: DataFrame, products: DataFrame) -> DataFrame:
    """Per supply id: products using it, how many are known, combined cost, any perishable."""
    known = products.select("product_sku").distinct().withColumn("__known", F.lit(1))
    s = supplies.join(known, "product_sku", "left")
    return s.groupBy("supply_id").agg(
        F.count(F.lit(1)).alias("products_using"), F.count("__known").alias("known_products"),
        F.sum("cost").cast(MONEY_SUM).alias("total_cost"), F.bool_or("is_perishable").alias("any_perishable"))


def order_item_reconciliation(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose subtotal differs from the summed current prices of their items."""
    priced = _items_priced(items, products)
    per_order = priced.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.coalesce("price", F.lit(0))).alias("item_price_sum"),
        F.count_if(F.col("price").isNull()).alias("missing_prices"))
    o = orders.where(F.col("subtotal").isNotNull()).select("order_id", "subtotal")
    rec = o.join(per_order, "order_id", "left").select(
        "order_id", "subtotal", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.col("item_price_sum").cast(MONEY_SUM), _zero()).alias("item_price_sum"),
        F.coalesce("missing_prices", F.lit(0)).cast("bigint").alias("missing_prices"))
    rec = rec.withColumn("difference", (F.col("subtotal") - F.col("item_price_sum")).cast("decimal(29,2)"))
    return rec.where(F.col("difference") != 0)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first order month with active customers in each later month."""
    active = (orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
              .select("customer_id", month_start("ordered_at").alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offset = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (active.join(cohorts, "customer_id").select("cohort_month", offset.alias("month_offset"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = counts.where(F.col("month_offset") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_customers", "cohort_size")


def first_order_ids(orders: DataFrame) -> DataFrame:
    """Each customer's first order id by (ordered_at, NULL last; order_id)."""
    first = F.min(F.struct(F.col("ordered_at").isNull().alias("n"), "ordered_at", "order_id"))
    return (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(first.alias("f"))
            .select(F.col("f.order_id").alias("first_order_id")))


def first_vs_repeat_monthly(orders: DataFrame) -> DataFrame:
    """Per month: customers' first orders and repeat orders, with their sales.

    An order is a first order when it is number 1 in its customer's sequence; that is the
    customer's minimum (ordered_at, order_id), found by aggregation rather than a window.
    """
    firsts = first_order_ids(orders).withColumn("__first", F.lit(True))
    o = (orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
         .join(firsts, F.col("order_id") == F.col("first_order_id"), "left"))
    is_first = F.coalesce("__first", F.lit(False))
    return o.groupBy(month_start("ordered_at").alias("month")).agg(
        F.count_if(is_first).alias("first_orders"), F.count_if(~is_first).alias("repeat_orders"),
        F.coalesce(F.sum(F.when(is_first, F.col("order_total"))).cast(MONEY_SUM), _zero()).alias("first_sales"),
        F.coalesce(F.sum(F.when(~is_first, F.col("order_total"))).cast(MONEY_SUM), _zero()).alias("repeat_sales"))


def approx_buyers_per_product(items: DataFrame, orders: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    """Estimated distinct buying customers per SKU (HyperLogLog++, mergeable per task)."""
    buyers = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    sold = items.where(F.col("product_sku").isNotNull() & F.col("order_id").isNotNull()).select("order_id", "product_sku")
    return (sold.join(buyers, "order_id").groupBy("product_sku")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_estimate")))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per store: exact order count and approximate median and 90th percentile of order total."""
    o = orders.where(F.col("store_id").isNotNull() & F.col("order_total").isNotNull())
    q = F.percentile_approx("order_total", [0.5, 0.9], accuracy)
    return (o.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("store_id", "orders", F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p90")))


# -- jobs ---------------------------------------------------------------------------------------

def _typed(spark: SparkSession, data_dir: str, *entities: str) -> dict[str, DataFrame]:
    prepare(spark)
    return typed_bronze(spark, data_dir, list(entities))


def run_daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "orders", "stores")
    return daily_store_sales(b["orders"], b["stores"])


def run_monthly_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "items", "orders", "products")
    return monthly_type_revenue(b["items"], b["orders"], b["products"])


def run_customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "customers", "orders")
    return customer_segment_summary(S.customer_totals(b["customers"], b["orders"]))


def run_top_customers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_per_store(_typed(spark, data_dir, "orders")["orders"])


def run_top_products_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "products", "items", "supplies")
    return top_products_per_type(S.silver_products(b["products"], b["items"], b["supplies"]))


def run_customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_gaps(_typed(spark, data_dir, "orders")["orders"])


def run_basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "orders", "items")
    return basket_size_histogram(b["orders"], b["items"])


def run_product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_pair_counts(_typed(spark, data_dir, "items")["items"])


def run_product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "products", "items", "supplies")
    return product_margin(S.silver_products(b["products"], b["items"], b["supplies"]))


def run_perishable_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "items", "orders", "products", "supplies")
    return perishable_revenue_by_month(b["items"], b["orders"], b["products"], b["supplies"])


def run_monthly_store_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "items", "orders", "products", "supplies")
    return monthly_store_profit(b["items"], b["orders"], b["products"], b["supplies"])


def run_monthly_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "items", "orders", "supplies")
    return monthly_supply_demand(b["items"], b["orders"], b["supplies"])


def run_supply_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "supplies", "products")
    return supply_usage(b["supplies"], b["products"])


def run_order_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "orders", "items", "products")
    return order_item_reconciliation(b["orders"], b["items"], b["products"])


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(_typed(spark, data_dir, "orders")["orders"])


def run_first_vs_repeat_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_vs_repeat_monthly(_typed(spark, data_dir, "orders")["orders"])


def run_approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "items", "orders")
    return approx_buyers_per_product(b["items"], b["orders"])


def run_approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_order_value_quantiles(_typed(spark, data_dir, "orders")["orders"])


def store_tax_reconciliation(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store and month: orders whose tax differs from subtotal times the store's rate.

    Expected tax is rounded half up to whole minor units. Orders without a subtotal, tax, known
    store or rate are left out; a NULL order time forms its own month.
    """
    o = left_lookup(orders.where(F.col("subtotal").isNotNull() & F.col("tax_paid").isNotNull()),
                    stores, "store_id", ["tax_rate"]).where(F.col("tax_rate").isNotNull())
    expected = F.round(F.col("subtotal") * F.col("tax_rate"), 0).cast("decimal(18,2)")
    o = o.withColumn("expected_tax", expected)
    return o.groupBy("store_id", month_start("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("tax_paid") != F.col("expected_tax")).alias("mismatched_orders"),
        F.sum("tax_paid").cast(MONEY_SUM).alias("tax_paid"),
        F.sum("expected_tax").cast(MONEY_SUM).alias("expected_tax"),
        (F.sum("tax_paid") - F.sum("expected_tax")).cast("decimal(29,2)").alias("difference"))


DELTA_COLUMNS = ["customer_id", "ordered_at", "store_id", "subtotal", "tax_paid", "order_total"]


def delta_delivery_profile(orders: DataFrame, delta: DataFrame) -> DataFrame:
    """What a re-delivered order extract holds, relative to the stored orders.

    New ids are 'new_after_watermark' (later than every stored order time), 'new_late' (inside
    the stored range) or 'new_undated'; known ids are 'unchanged', 'moved_store' (store
    differs) or 'corrected' (other values differ). One row per category that occurs.
    """
    mark = orders.agg(F.max("ordered_at")).scalar()
    old = orders.select("order_id", *[F.col(c).alias(f"__o_{c}") for c in DELTA_COLUMNS], F.lit(True).alias("__known"))
    d = delta.join(old, "order_id", "left").withColumn("__wm", mark)
    same = None
    for c in DELTA_COLUMNS:
        term = F.col(c).eqNullSafe(F.col(f"__o_{c}"))
        same = term if same is None else same & term
    category = (F.when(F.col("__known").isNull() & F.col("ordered_at").isNull(), F.lit("new_undated"))
                .when(F.col("__known").isNull() & (F.col("__wm").isNull() | (F.col("ordered_at") > F.col("__wm"))),
                      F.lit("new_after_watermark"))
                .when(F.col("__known").isNull(), F.lit("new_late"))
                .when(same, F.lit("unchanged"))
                .when(~F.col("store_id").eqNullSafe(F.col("__o_store_id")), F.lit("moved_store"))
                .otherwise(F.lit("corrected")))
    return d.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast(MONEY_SUM).alias("order_total"))


def run_store_tax_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _typed(spark, data_dir, "orders", "stores")
    return store_tax_reconciliation(b["orders"], b["stores"])


def run_delta_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..sources.raw import read_raw
    from ..specs import ORDERS, ORDERS_DELTA_TABLE
    from .bronze import typed
    orders = _typed(spark, data_dir, "orders")["orders"]
    delta = typed(read_raw(spark, data_dir, ORDERS_DELTA_TABLE), ORDERS)
    return delta_delivery_profile(orders, delta)
