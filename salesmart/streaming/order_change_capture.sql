-- Insert and update events of orders between the first load and the merged re-delivery.
with o1 as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id,
                   cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid,
                   cast(order_total as decimal(18,2)) as order_total from raw_orders),
d as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id,
             cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid,
             cast(order_total as decimal(18,2)) as order_total from raw_orders_delta),
o2 as (select * from o1 where order_id not in (select order_id from d) union all select * from d)
select o2.order_id, case when o1.order_id is null then 'c' else 'u' end as _op, o2.customer_id, o2.ordered_at,
       o2.store_id, o2.subtotal, o2.tax_paid, o2.order_total
from o2 left join o1 on o1.order_id = o2.order_id
where o1.order_id is null
   or o1.customer_id is distinct from o2.customer_id or o1.ordered_at is distinct from o2.ordered_at
   or o1.store_id is distinct from o2.store_id or o1.subtotal is distinct from o2.subtotal
   or o1.tax_paid is distinct from o2.tax_paid or o1.order_total is distinct from o2.order_total
