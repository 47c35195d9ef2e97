-- Replica of bronze customers: last change per key by offset, removals dropped.
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_customers'),
e as (select json_extract_string(key, '$.payload.customer_id') as customer_id, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by customer_id order by seq desc) = 1)
select customer_id, json_extract_string(after, '$.customer_name') as customer_name, cast(json_extract_string(after, '$.bronze_loaded_at') as timestamptz) as bronze_loaded_at, json_extract_string(after, '$.email') as email from l where op <> 'd'
