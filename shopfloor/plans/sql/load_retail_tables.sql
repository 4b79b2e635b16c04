SELECT 'sale' AS table_name, count(*)::BIGINT AS rows FROM sale
UNION ALL SELECT 'have_discount', count(*) FROM have_discount
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'assign_to', count(*) FROM assign_to
UNION ALL SELECT 'category', count(*) FROM category
UNION ALL SELECT 'store', count(*) FROM store
UNION ALL SELECT 'city', count(*) FROM city
UNION ALL SELECT 'sale_date', count(*) FROM sale_date
UNION ALL SELECT 'ad_camp', count(*) FROM ad_camp
UNION ALL SELECT 'have_camp', count(*) FROM have_camp
UNION ALL SELECT 'holiday', count(*) FROM holiday
