-- List price less summed supply cost per product.
with p as (select sku as product_sku, name as product_name, type as product_type, cast(price as decimal(18,2)) as price, description as product_description from raw_products),
i as (select id as item_id, order_id, sku as product_sku from raw_items),
u as (select id as supply_id, name as supply_name, cast(cost as decimal(18,2)) as cost, cast(perishable as boolean) as is_perishable, sku as product_sku from raw_supplies),
ps as (select i.product_sku, count(i.item_id) as n, sum(p.price) as rev
       from i left join p on i.product_sku = p.product_sku group by i.product_sku),
us as (select product_sku, count(supply_id) as sc, sum(cost) as cost from u group by product_sku),
pr as (select p.*, coalesce(ps.n, 0) as total_items_sold, coalesce(ps.rev, 0) as total_item_revenue,
       coalesce(us.sc, 0) as supply_count, coalesce(us.cost, 0) as total_supply_cost
       from p left join ps on p.product_sku = ps.product_sku left join us on p.product_sku = us.product_sku),
sp as (select product_sku, product_name, product_type, price, product_description,
       cast(total_items_sold as bigint) as total_items_sold, cast(total_item_revenue as decimal(28,2)) as total_item_revenue,
       cast(supply_count as bigint) as supply_count, cast(total_supply_cost as decimal(28,2)) as total_supply_cost,
       cast(cast(sum(price) over (partition by product_type) as double) / count(price) over (partition by product_type)
            as decimal(22,6)) as avg_price_in_product_type,
       cast(dense_rank() over (partition by product_type order by total_item_revenue desc nulls first) as bigint)
            as revenue_rank_in_product_type
       from pr)

select product_sku, price, total_supply_cost, cast(price - total_supply_cost as decimal(29,2)) as unit_margin,
       case when price is null or price = 0 then null
            else cast(price - total_supply_cost as double) / cast(price as double) end as margin_ratio
from sp
