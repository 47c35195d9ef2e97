-- Products using each supply, known products, cost and perishability.
with u as (select id as supply_id, name as supply_name, cast(cost as decimal(18,2)) as cost, cast(perishable as boolean) as is_perishable, sku as product_sku from raw_supplies),
p as (select sku as product_sku, name as product_name, type as product_type, cast(price as decimal(18,2)) as price, description as product_description from raw_products)
select supply_id, count(*) as products_using,
       count(*) filter (where product_sku in (select product_sku from p)) as known_products,
       cast(sum(cost) as decimal(28,2)) as total_cost, bool_or(is_perishable) as any_perishable
from u group by supply_id
