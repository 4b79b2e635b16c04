SELECT 'Product' AS name, count(pid)::BIGINT AS count FROM product
UNION ALL SELECT 'Store', count(store_number)::BIGINT FROM store
UNION ALL SELECT 'Store with food', (count(*) FILTER (WHERE restaurant OR snack_bar))::BIGINT FROM store
UNION ALL SELECT 'Store with childcare', (count(*) FILTER (WHERE time_limit <> 0))::BIGINT FROM store
UNION ALL SELECT 'Campaign', count(description)::BIGINT FROM ad_camp
