-- Revenue, supply cost and profit per store and month, item by item.
with cost as (select sku, sum(cast(cost as decimal(18,2))) as cost from raw_supplies group by sku),
sold as (select o.store_id, cast(date_trunc('month', cast(o.ordered_at as timestamp)) as date) as month,
         cast(p.price as decimal(18,2)) as price, c.cost
         from raw_items i join raw_orders o on i.order_id = o.id left join raw_products p on i.sku = p.sku
         left join cost c on i.sku = c.sku where o.ordered_at is not null),
totals as (select store_id, month, count(*) as items_sold, cast(coalesce(sum(price), 0) as decimal(28,2)) as revenue,
           cast(coalesce(sum(cost), 0) as decimal(28,2)) as supply_cost from sold group by all)
select *, revenue - supply_cost as gross_profit,
       cast(revenue - supply_cost as double) / nullif(cast(revenue as double), 0) as margin_ratio from totals
