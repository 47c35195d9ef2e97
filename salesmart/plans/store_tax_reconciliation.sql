-- Per store and month: orders whose tax differs from subtotal times the store's rate.
with o as (select id as order_id, store_id, cast(ordered_at as timestamp) as ordered_at,
                  cast(subtotal as decimal(18,2)) as subtotal, cast(tax_paid as decimal(18,2)) as tax_paid from raw_orders),
s as (select id as store_id, cast(tax_rate as decimal(9,6)) as tax_rate from raw_stores),
x as (select o.*, cast(round(o.subtotal * s.tax_rate, 0) as decimal(18,2)) as expected_tax
      from o join s on o.store_id = s.store_id
      where o.subtotal is not null and o.tax_paid is not null and s.tax_rate is not null)
select store_id, cast(date_trunc('month', ordered_at) as date) as month, count(*) as orders,
       count(*) filter (where tax_paid <> expected_tax) as mismatched_orders,
       cast(sum(tax_paid) as decimal(28,2)) as tax_paid, cast(sum(expected_tax) as decimal(28,2)) as expected_tax,
       cast(sum(tax_paid) - sum(expected_tax) as decimal(29,2)) as difference
from x group by 1, 2
