-- Replica of bronze products: last change per key by offset, removals dropped.
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_products'),
e as (select json_extract_string(key, '$.payload.product_sku') as product_sku, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by product_sku order by seq desc) = 1)
select product_sku, json_extract_string(after, '$.product_name') as product_name, json_extract_string(after, '$.product_type') as product_type, cast(json_extract_string(after, '$.price') as decimal(18,2)) as price, json_extract_string(after, '$.product_description') as product_description, cast(json_extract_string(after, '$.bronze_loaded_at') as timestamptz) as bronze_loaded_at from l where op <> 'd'
