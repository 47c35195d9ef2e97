-- Replica of bronze items: last change per key by offset, removals dropped.
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_items'),
e as (select json_extract_string(key, '$.payload.item_id') as item_id, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by item_id order by seq desc) = 1)
select item_id, json_extract_string(after, '$.order_id') as order_id, json_extract_string(after, '$.product_sku') as product_sku, cast(json_extract_string(after, '$.bronze_loaded_at') as timestamptz) as bronze_loaded_at from l where op <> 'd'
