-- bronze customers: every column but the load time.
select id as customer_id, name as customer_name from raw_customers
