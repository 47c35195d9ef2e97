-- bronze orders merge delta: every column but the load time.
with o1 as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders),
d as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders_delta)
select * from o1 where order_id not in (select order_id from d) union all select * from d
