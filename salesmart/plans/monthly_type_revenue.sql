-- Units and revenue per product type and month.
with i as (select id as item_id, order_id, sku as product_sku from raw_items),
o as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders),
p as (select sku as product_sku, name as product_name, type as product_type, cast(price as decimal(18,2)) as price, description as product_description from raw_products)
select coalesce(p.product_type, 'unknown') as product_type, cast(date_trunc('month', o.ordered_at) as date) as month,
       count(*) as items_sold, cast(sum(p.price) as decimal(28,2)) as revenue
from i join o on i.order_id = o.order_id left join p on i.product_sku = p.product_sku
where o.ordered_at is not null group by 1, 2
