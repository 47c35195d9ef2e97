-- bronze supplies: every column but the load time.
select id as supply_id, name as supply_name, cast(cost as decimal(18,2)) as cost, cast(perishable as boolean) as is_perishable, sku as product_sku from raw_supplies
