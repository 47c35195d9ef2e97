-- Orphan references per relationship, before silver is built.
with o as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders),
c as (select id as customer_id, name as customer_name from raw_customers),
s as (select id as store_id, name as store_name, cast(opened_at as timestamp) as opened_at, cast(tax_rate as decimal(9,6)) as tax_rate from raw_stores),
i as (select id as item_id, order_id, sku as product_sku from raw_items),
p as (select sku as product_sku, name as product_name, type as product_type, cast(price as decimal(18,2)) as price, description as product_description from raw_products),
u as (select id as supply_id, name as supply_name, cast(cost as decimal(18,2)) as cost, cast(perishable as boolean) as is_perishable, sku as product_sku from raw_supplies)
select 'order_customer' as relation, order_id as child_key, customer_id as missing_value from o
 where customer_id is not null and customer_id not in (select customer_id from c)
union all select 'order_store', order_id, store_id from o
 where store_id is not null and store_id not in (select store_id from s)
union all select 'item_order', item_id, order_id from i
 where order_id is not null and order_id not in (select order_id from o)
union all select 'item_product', item_id, product_sku from i
 where product_sku is not null and product_sku not in (select product_sku from p)
union all select 'supply_product', supply_id || '|' || product_sku, product_sku from u
 where product_sku is not null and product_sku not in (select product_sku from p)
