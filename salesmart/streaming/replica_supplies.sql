-- Replica of bronze supplies: last change per key by offset, removals dropped.
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_supplies'),
e as (select json_extract_string(key, '$.payload.supply_id') as supply_id, json_extract_string(key, '$.payload.product_sku') as product_sku, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by supply_id, product_sku order by seq desc) = 1)
select supply_id, json_extract_string(after, '$.supply_name') as supply_name, cast(json_extract_string(after, '$.cost') as decimal(18,2)) as cost, cast(json_extract_string(after, '$.is_perishable') as boolean) as is_perishable, product_sku, cast(json_extract_string(after, '$.bronze_loaded_at') as timestamptz) as bronze_loaded_at from l where op <> 'd'
