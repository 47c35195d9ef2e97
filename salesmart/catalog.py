"""Every job of the library by name: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw extracts (``raw_orders.parquet``, ...) and the
change-record delivery (``change_records.parquet``).
"""

from __future__ import annotations

from .plans import analytics as A
from .plans import bronze as B
from .plans import replicated as R
from .plans import warehouse as W
from .streaming import jobs as J
from .streaming import publish as PB
from .streaming import versions as V

QUERIES = {
    "bronze_customers": B.run_bronze_customers,
    "bronze_orders": B.run_bronze_orders,
    "bronze_items": B.run_bronze_items,
    "bronze_products": B.run_bronze_products,
    "bronze_stores": B.run_bronze_stores,
    "bronze_supplies": B.run_bronze_supplies,
    "bronze_orders_merge_delta": B.run_bronze_orders_merge_delta,
    "bronze_orders_watermark_merge": B.run_bronze_orders_watermark_merge,
    "raw_key_violations": B.run_raw_key_violations,
    "silver_customers": W.run_silver_customers,
    "silver_stores": W.run_silver_stores,
    "silver_orders": W.run_silver_orders,
    "silver_items": W.run_silver_items,
    "silver_products": W.run_silver_products,
    "silver_supplies": W.run_silver_supplies,
    "silver_customers_products": W.run_silver_customers_products,
    "silver_customer_order_lines": W.run_silver_customer_order_lines,
    "dim_customers": W.run_dim_customers,
    "dim_dates": W.run_dim_dates,
    "dim_product_types": W.run_dim_product_types,
    "dim_products": W.run_dim_products,
    "dim_stores": W.run_dim_stores,
    "dim_supplies": W.run_dim_supplies,
    "fact_orders": W.run_fact_orders,
    "fact_order_items": W.run_fact_order_items,
    "fact_customer_products": W.run_fact_customer_products,
    "quality_report": W.run_quality_report,
    "orphan_rows": W.run_orphan_rows,
    "refresh_warehouse_full": W.run_refresh_warehouse_full,
    "refresh_warehouse_incremental": W.run_refresh_warehouse_incremental,
    "daily_store_sales": A.run_daily_store_sales,
    "monthly_type_revenue": A.run_monthly_type_revenue,
    "customer_segment_summary": A.run_customer_segment_summary,
    "top_customers_per_store": A.run_top_customers_per_store,
    "top_products_per_type": A.run_top_products_per_type,
    "customer_order_gaps": A.run_customer_order_gaps,
    "basket_size_histogram": A.run_basket_size_histogram,
    "product_pair_counts": A.run_product_pair_counts,
    "product_margin": A.run_product_margin,
    "perishable_revenue_by_month": A.run_perishable_revenue_by_month,
    "supply_usage": A.run_supply_usage,
    "order_item_reconciliation": A.run_order_item_reconciliation,
    "cohort_retention": A.run_cohort_retention,
    "first_vs_repeat_monthly": A.run_first_vs_repeat_monthly,
    "approx_buyers_per_product": A.run_approx_buyers_per_product,
    "approx_order_value_quantiles": A.run_approx_order_value_quantiles,
    "replica_orders": J.run_replica_orders,
    "replica_customers": J.run_replica_customers,
    "replica_items": J.run_replica_items,
    "replica_products": J.run_replica_products,
    "replica_stores": J.run_replica_stores,
    "replica_supplies": J.run_replica_supplies,
    "replicate_all_tables": J.run_replicate_all_tables,
    "order_change_log": J.run_order_change_log,
    "customer_change_counts": J.run_customer_change_counts,
    "live_store_totals": J.run_live_store_totals,
    "publish_initial_snapshot": PB.run_publish_initial_snapshot,
    "order_change_capture": PB.run_order_change_capture,
    "publish_order_changes": PB.run_publish_order_changes,
    "replica_orders_jdbc": J.run_replica_orders_jdbc,
    "replicate_all_tables_jdbc": J.run_replicate_all_tables_jdbc,
    "store_tax_reconciliation": A.run_store_tax_reconciliation,
    "delta_delivery_profile": A.run_delta_delivery_profile,
    "replica_drift": J.run_replica_drift,
    "monthly_store_profit": A.run_monthly_store_profit,
    "monthly_supply_demand": A.run_monthly_supply_demand,
    "customer_history": V.run_customer_history,
    "refresh_warehouse_from_replicas": R.run_refresh_warehouse_from_replicas,
    "import_log_append": J.run_import_log_append,
}
