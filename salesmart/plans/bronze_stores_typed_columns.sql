-- bronze stores: every column but the load time.
select id as store_id, name as store_name, cast(opened_at as timestamp) as opened_at, cast(tax_rate as decimal(9,6)) as tax_rate from raw_stores
