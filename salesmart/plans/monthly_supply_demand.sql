-- Supplies used per store, supply and month, one row per item and supply before summing.
select o.store_id, u.id as supply_id, cast(date_trunc('month', cast(o.ordered_at as timestamp)) as date) as month,
       count(*) as units_used, cast(coalesce(sum(cast(u.cost as decimal(18,2))), 0) as decimal(28,2)) as total_cost
from raw_items i join raw_orders o on i.order_id = o.id join raw_supplies u on i.sku = u.sku
where o.ordered_at is not null group by all
