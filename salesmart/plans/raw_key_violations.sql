-- NULL and repeated keys of the raw extracts.
select table_name, key_text, problem, cast(row_count as bigint) as row_count from (
select 'raw_customers' as table_name, cast(null as varchar) as key_text, 'null' as problem, count(*) as row_count from raw_customers where id is null having count(*) > 0
union all select 'raw_customers', id, 'repeated', count(*) from raw_customers where id is not null group by id having count(*) > 1
union all select 'raw_orders' as table_name, cast(null as varchar) as key_text, 'null' as problem, count(*) as row_count from raw_orders where id is null having count(*) > 0
union all select 'raw_orders', id, 'repeated', count(*) from raw_orders where id is not null group by id having count(*) > 1
union all select 'raw_items' as table_name, cast(null as varchar) as key_text, 'null' as problem, count(*) as row_count from raw_items where id is null having count(*) > 0
union all select 'raw_items', id, 'repeated', count(*) from raw_items where id is not null group by id having count(*) > 1
union all select 'raw_products' as table_name, cast(null as varchar) as key_text, 'null' as problem, count(*) as row_count from raw_products where sku is null having count(*) > 0
union all select 'raw_products', sku, 'repeated', count(*) from raw_products where sku is not null group by sku having count(*) > 1
union all select 'raw_stores' as table_name, cast(null as varchar) as key_text, 'null' as problem, count(*) as row_count from raw_stores where id is null having count(*) > 0
union all select 'raw_stores', id, 'repeated', count(*) from raw_stores where id is not null group by id having count(*) > 1
union all select 'raw_supplies' as table_name, cast(null as varchar) as key_text, 'null' as problem, count(*) as row_count from raw_supplies where id is null or sku is null having count(*) > 0
union all select 'raw_supplies', id || '|' || sku, 'repeated', count(*) from raw_supplies where id is not null and sku is not null group by id, sku having count(*) > 1
union all select 'raw_orders_delta' as table_name, cast(null as varchar) as key_text, 'null' as problem, count(*) as row_count from raw_orders_delta where id is null having count(*) > 0
union all select 'raw_orders_delta', id, 'repeated', count(*) from raw_orders_delta where id is not null group by id having count(*) > 1
)
