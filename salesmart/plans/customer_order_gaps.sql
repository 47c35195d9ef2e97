-- Gaps between consecutive orders per repeat customer, in days.
with o as (select customer as customer_id, id as order_id, cast(ordered_at as timestamp) as ordered_at from raw_orders
           where customer is not null and ordered_at is not null),
g as (select customer_id, ordered_at, lag(ordered_at) over (partition by customer_id order by ordered_at, order_id) as prev_at from o),
x as (select customer_id, (epoch_us(ordered_at) - epoch_us(prev_at)) / 86400000000.0 as gap, prev_at, ordered_at
      from g where prev_at is not null)
select customer_id, count(*) as gap_count,
       ((epoch_us(max(ordered_at)) - epoch_us(min(prev_at))) / 86400000000.0) / count(*) as mean_gap_days,
       max(gap) as max_gap_days
from x group by customer_id
