-- Orders whose subtotal differs from the sum of their item prices.
with o as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders),
i as (select id as item_id, order_id, sku as product_sku from raw_items),
p as (select sku as product_sku, name as product_name, type as product_type, cast(price as decimal(18,2)) as price, description as product_description from raw_products)
, t as (select i.order_id, count(*) as items, sum(coalesce(p.price, 0)) as s, count(*) filter (where p.price is null) as m
       from i left join p on i.product_sku = p.product_sku where i.order_id is not null group by i.order_id),
r as (select o.order_id, o.subtotal, cast(coalesce(t.items, 0) as bigint) as items,
       cast(coalesce(t.s, 0) as decimal(28,2)) as item_price_sum, cast(coalesce(t.m, 0) as bigint) as missing_prices
       from o left join t on o.order_id = t.order_id where o.subtotal is not null)
select *, cast(subtotal - item_price_sum as decimal(29,2)) as difference from r where subtotal - item_price_sum <> 0
