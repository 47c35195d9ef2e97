-- What a re-delivered order extract holds relative to the stored orders, per category.
with o as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id,
                  cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid,
                  cast(order_total as decimal(18,2)) as order_total from raw_orders),
d as (select id as order_id, customer as customer_id, cast(ordered_at as timestamp) as ordered_at, store_id,
             cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid,
             cast(order_total as decimal(18,2)) as order_total from raw_orders_delta),
c as (select d.order_total,
             case when o.order_id is null and d.ordered_at is null then 'new_undated'
                  when o.order_id is null and d.ordered_at > (select max(ordered_at) from o) then 'new_after_watermark'
                  when o.order_id is null then 'new_late'
                  when d.customer_id is not distinct from o.customer_id and d.ordered_at is not distinct from o.ordered_at
                   and d.store_id is not distinct from o.store_id and d.subtotal is not distinct from o.subtotal
                   and d.tax_paid is not distinct from o.tax_paid and d.order_total is not distinct from o.order_total
                       then 'unchanged'
                  when d.store_id is distinct from o.store_id then 'moved_store'
                  else 'corrected' end as category
      from d left join o on d.order_id = o.order_id)
select category, count(*) as orders, cast(sum(order_total) as decimal(28,2)) as order_total from c group by category
