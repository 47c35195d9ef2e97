-- Customers, orders and spend per value segment.
with sc as (
with c as (select id as customer_id, name as customer_name from raw_customers),
o as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at,
             cast(order_total as decimal(18,2)) as order_total from raw_orders),
r as (select customer_id, count(*) as n, sum(order_total) as s,
             cast(cast(sum(order_total) as double) / count(order_total) as decimal(22,6)) as a,
             min(ordered_at) as f, max(ordered_at) as l
      from o where customer_id is not null group by customer_id),
b as (select c.customer_id, c.customer_name, coalesce(r.n, 0) as total_orders,
             coalesce(r.s, 0) as total_purchase_amount, coalesce(r.a, 0) as avg_order_amount,
             r.f as first_order_at, r.l as last_order_at
      from c left join r on c.customer_id = r.customer_id)
select customer_id, customer_name, cast(total_orders as bigint) as total_orders,
       cast(total_purchase_amount as decimal(28,2)) as total_purchase_amount,
       cast(avg_order_amount as decimal(22,6)) as avg_order_amount, first_order_at, last_order_at,
       cast(dense_rank() over (order by total_purchase_amount desc) as bigint) as customer_value_rank,
       case when total_purchase_amount >= 5000 then 'high_value'
            when total_purchase_amount > 0 then 'active' else 'no_orders' end as customer_segment
from b
)
select customer_segment, count(*) as customers, cast(sum(total_orders) as bigint) as orders,
       cast(sum(total_purchase_amount) as decimal(38,2)) as total_purchase_amount from sc group by 1
