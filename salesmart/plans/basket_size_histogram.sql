-- Orders per basket size, empty baskets included.
with o as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders),
i as (select id as item_id, order_id, sku as product_sku from raw_items)
, n as (select o.order_id, count(i.item_id) as items from o left join i on i.order_id = o.order_id group by o.order_id)
select cast(items as bigint) as items, count(*) as orders from n group by items
