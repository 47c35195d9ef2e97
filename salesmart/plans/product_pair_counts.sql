-- Baskets holding both SKUs of a pair, for pairs in at least two baskets.
with i as (select id as item_id, order_id, sku as product_sku from raw_items)
, b as (select distinct order_id, product_sku from i where order_id is not null and product_sku is not null)
select a.product_sku as sku_a, b2.product_sku as sku_b, count(*) as baskets
from b a join b b2 on a.order_id = b2.order_id and a.product_sku < b2.product_sku
group by 1, 2 having count(*) >= 2
