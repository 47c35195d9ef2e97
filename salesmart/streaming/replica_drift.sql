-- Replicas from the change stream reconciled with bronze loaded from the extracts.
with r_customers as (
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_customers'),
e as (select json_extract_string(key, '$.payload.customer_id') as customer_id, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by customer_id order by seq desc) = 1)
select customer_id, json_extract_string(after, '$.customer_name') as customer_name, cast(json_extract_string(after, '$.bronze_loaded_at') as timestamptz) as bronze_loaded_at, json_extract_string(after, '$.email') as email from l where op <> 'd'
),
b_customers as (
select id as customer_id, name as customer_name from raw_customers
),
r_orders as (
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_orders'),
e as (select json_extract_string(key, '$.payload.order_id') as order_id, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by order_id order by seq desc) = 1)
select order_id, json_extract_string(after, '$.customer_id') as customer_id, make_timestamp(cast(json_extract_string(after, '$.ordered_at') as bigint)) as ordered_at, json_extract_string(after, '$.store_id') as store_id, cast(json_extract_string(after, '$.subtotal') as decimal(18,2)) as subtotal, cast(json_extract_string(after, '$.tax_paid') as decimal(18,2)) as tax_paid, cast(json_extract_string(after, '$.order_total') as decimal(18,2)) as order_total, cast(json_extract_string(after, '$.bronze_loaded_at') as timestamptz) as bronze_loaded_at from l where op <> 'd'
),
b_orders as (
select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id, cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid, cast(order_total as decimal(18,2)) as order_total from raw_orders
),
r_items as (
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_items'),
e as (select json_extract_string(key, '$.payload.item_id') as item_id, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by item_id order by seq desc) = 1)
select item_id, json_extract_string(after, '$.order_id') as order_id, json_extract_string(after, '$.product_sku') as product_sku, cast(json_extract_string(after, '$.bronze_loaded_at') as timestamptz) as bronze_loaded_at from l where op <> 'd'
),
b_items as (
select id as item_id, order_id, sku as product_sku from raw_items
),
r_products as (
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_products'),
e as (select json_extract_string(key, '$.payload.product_sku') as product_sku, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by product_sku order by seq desc) = 1)
select product_sku, json_extract_string(after, '$.product_name') as product_name, json_extract_string(after, '$.product_type') as product_type, cast(json_extract_string(after, '$.price') as decimal(18,2)) as price, json_extract_string(after, '$.product_description') as product_description, cast(json_extract_string(after, '$.bronze_loaded_at') as timestamptz) as bronze_loaded_at from l where op <> 'd'
),
b_products as (
select sku as product_sku, name as product_name, type as product_type, cast(price as decimal(18,2)) as price, description as product_description from raw_products
),
r_stores as (
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_stores'),
e as (select json_extract_string(key, '$.payload.store_id') as store_id, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by store_id order by seq desc) = 1)
select store_id, json_extract_string(after, '$.store_name') as store_name, make_timestamp(cast(json_extract_string(after, '$.opened_at') as bigint)) as opened_at, cast(json_extract_string(after, '$.tax_rate') as decimal(9,6)) as tax_rate, cast(json_extract_string(after, '$.bronze_loaded_at') as timestamptz) as bronze_loaded_at from l where op <> 'd'
),
b_stores as (
select id as store_id, name as store_name, cast(opened_at as timestamp) as opened_at, cast(tax_rate as decimal(9,6)) as tax_rate from raw_stores
),
r_supplies as (
with d as (select distinct partition, "offset", key, value from change_records
               where topic = 'shop_bronze.bronze_supplies'),
e as (select json_extract_string(key, '$.payload.supply_id') as supply_id, json_extract_string(key, '$.payload.product_sku') as product_sku, "offset" as seq, partition,
             case when value is null then 'd' else json_extract_string(value, '$.payload.op') end as op,
             json_extract_string(value, '$.payload.ts_ms') as ts_ms,
             json_extract(value, '$.payload.after') as after, value is null as tomb from d),
l as (select * from e qualify row_number() over (partition by supply_id, product_sku order by seq desc) = 1)
select supply_id, json_extract_string(after, '$.supply_name') as supply_name, cast(json_extract_string(after, '$.cost') as decimal(18,2)) as cost, cast(json_extract_string(after, '$.is_perishable') as boolean) as is_perishable, product_sku, cast(json_extract_string(after, '$.bronze_loaded_at') as timestamptz) as bronze_loaded_at from l where op <> 'd'
),
b_supplies as (
select id as supply_id, name as supply_name, cast(cost as decimal(18,2)) as cost, cast(perishable as boolean) as is_perishable, sku as product_sku from raw_supplies
)
select 'bronze_customers' as table_name,
       case when b.customer_id is null then 'replica_only' when r.customer_id is null then 'bronze_only'
            when r.customer_name is distinct from b.customer_name then 'different' else 'equal' end as status, count(*) as keys
from r_customers r full join b_customers b on r.customer_id = b.customer_id group by 1, 2
union all
select 'bronze_orders' as table_name,
       case when b.order_id is null then 'replica_only' when r.order_id is null then 'bronze_only'
            when r.customer_id is distinct from b.customer_id or r.ordered_at is distinct from b.ordered_at or r.store_id is distinct from b.store_id or r.subtotal is distinct from b.subtotal or r.tax_paid is distinct from b.tax_paid or r.order_total is distinct from b.order_total then 'different' else 'equal' end as status, count(*) as keys
from r_orders r full join b_orders b on r.order_id = b.order_id group by 1, 2
union all
select 'bronze_items' as table_name,
       case when b.item_id is null then 'replica_only' when r.item_id is null then 'bronze_only'
            when r.order_id is distinct from b.order_id or r.product_sku is distinct from b.product_sku then 'different' else 'equal' end as status, count(*) as keys
from r_items r full join b_items b on r.item_id = b.item_id group by 1, 2
union all
select 'bronze_products' as table_name,
       case when b.product_sku is null then 'replica_only' when r.product_sku is null then 'bronze_only'
            when r.product_name is distinct from b.product_name or r.product_type is distinct from b.product_type or r.price is distinct from b.price or r.product_description is distinct from b.product_description then 'different' else 'equal' end as status, count(*) as keys
from r_products r full join b_products b on r.product_sku = b.product_sku group by 1, 2
union all
select 'bronze_stores' as table_name,
       case when b.store_id is null then 'replica_only' when r.store_id is null then 'bronze_only'
            when r.store_name is distinct from b.store_name or r.opened_at is distinct from b.opened_at or r.tax_rate is distinct from b.tax_rate then 'different' else 'equal' end as status, count(*) as keys
from r_stores r full join b_stores b on r.store_id = b.store_id group by 1, 2
union all
select 'bronze_supplies' as table_name,
       case when b.supply_id is null then 'replica_only' when r.supply_id is null then 'bronze_only'
            when r.supply_name is distinct from b.supply_name or r.cost is distinct from b.cost or r.is_perishable is distinct from b.is_perishable then 'different' else 'equal' end as status, count(*) as keys
from r_supplies r full join b_supplies b on r.supply_id = b.supply_id and r.product_sku = b.product_sku group by 1, 2
