-- Orders, sales and distinct customers per store and day.
with o as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders),
s as (select id as store_id, name as store_name, cast(opened_at as timestamp) as opened_at, cast(tax_rate as decimal(9,6)) as tax_rate from raw_stores)
select o.store_id, cast(o.ordered_at as date) as order_date, s.store_name, count(*) as orders,
       cast(sum(o.order_total) as decimal(28,2)) as sales, count(distinct o.customer_id) as customers
from o left join s on o.store_id = s.store_id where o.ordered_at is not null
group by o.store_id, cast(o.ordered_at as date), s.store_name
