-- Monthly cohorts and their active customers per later month.
with o as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders)
, a as (select distinct customer_id, cast(date_trunc('month', ordered_at) as date) as m
       from o where customer_id is not null and ordered_at is not null),
f as (select customer_id, min(m) as cohort_month from a group by customer_id),
x as (select f.cohort_month, cast((year(a.m) - year(f.cohort_month)) * 12 + month(a.m) - month(f.cohort_month) as integer) as month_offset,
       a.customer_id from a join f on a.customer_id = f.customer_id),
z as (select cohort_month, count(*) as cohort_size from f group by 1)
select x.cohort_month, x.month_offset, count(*) as active_customers, z.cohort_size
from x join z on x.cohort_month = z.cohort_month group by 1, 2, 4
