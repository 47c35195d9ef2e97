-- Replica of bronze stores: last change per key by offset, removals dropped.
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_stores'),
e as (select json_extract_string(key, '$.payload.store_id') as store_id, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by store_id order by seq desc) = 1)
select store_id, json_extract_string(after, '$.store_name') as store_name, make_timestamp(cast(json_extract_string(after, '$.opened_at') as bigint)) as opened_at, cast(json_extract_string(after, '$.tax_rate') as decimal(9,6)) as tax_rate, cast(json_extract_string(after, '$.bronze_loaded_at') as timestamptz) as bronze_loaded_at from l where op <> 'd'
