-- bronze items: every column but the load time.
select id as item_id, order_id, sku as product_sku from raw_items
