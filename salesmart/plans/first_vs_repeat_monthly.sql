-- First and repeat orders and sales per month.
with o as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders)
, n as (select *, row_number() over (partition by customer_id order by ordered_at asc nulls last, order_id) as k from o)
select cast(date_trunc('month', ordered_at) as date) as month, count(*) filter (where k = 1) as first_orders,
       count(*) filter (where k > 1) as repeat_orders,
       cast(coalesce(sum(order_total) filter (where k = 1), 0) as decimal(28,2)) as first_sales,
       cast(coalesce(sum(order_total) filter (where k > 1), 0) as decimal(28,2)) as repeat_sales
from n where customer_id is not null and ordered_at is not null group by 1
