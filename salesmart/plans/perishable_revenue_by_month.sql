-- Monthly items and revenue, all and perishable.
with i as (select id as item_id, order_id, sku as product_sku from raw_items),
o as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders),
p as (select sku as product_sku, name as product_name, type as product_type, cast(price as decimal(18,2)) as price, description as product_description from raw_products),
u as (select id as supply_id, name as supply_name, cast(cost as decimal(18,2)) as cost, cast(perishable as boolean) as is_perishable, sku as product_sku from raw_supplies)
, ps as (select distinct product_sku from u where is_perishable)
select cast(date_trunc('month', o.ordered_at) as date) as month, count(*) as all_items,
       cast(coalesce(sum(p.price), 0) as decimal(28,2)) as all_revenue,
       count(ps.product_sku) as perishable_items,
       cast(coalesce(sum(case when ps.product_sku is not null then p.price end), 0) as decimal(28,2)) as perishable_revenue
from i join o on i.order_id = o.order_id left join p on i.product_sku = p.product_sku
left join ps on i.product_sku = ps.product_sku
where o.ordered_at is not null group by 1
