-- Snapshot, insert, update and delete events per customer key, and survival.
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_customers'),
e as (select json_extract_string(key, '$.payload.customer_id') as customer_id, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by customer_id order by seq desc) = 1)
select customer_id, count(*) filter (where op = 'r' and not tomb) as snapshots,
       count(*) filter (where op = 'c' and not tomb) as inserts, count(*) filter (where op = 'u' and not tomb) as updates,
       count(*) filter (where op = 'd' and not tomb) as deletes,
       bool_or(customer_id in (select customer_id from l where op <> 'd')) as present
from e group by customer_id
