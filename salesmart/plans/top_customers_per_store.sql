-- Each store's top five customers by dense rank of spend.
with o as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders)
, pc as (select store_id, customer_id, count(*) as orders, cast(sum(order_total) as decimal(28,2)) as spend
       from o where store_id is not null and customer_id is not null group by 1, 2 having sum(order_total) is not null),
r as (select *, cast(dense_rank() over (partition by store_id order by spend desc) as bigint) as store_rank from pc)
select store_id, customer_id, orders, spend, store_rank from r where store_rank <= 5
