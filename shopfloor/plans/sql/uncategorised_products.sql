SELECT p.pid, p.product_name, (SELECT count(*) FROM assign_to a WHERE a.pid = p.pid)::BIGINT AS assignments
FROM product p
WHERE NOT EXISTS (SELECT 1 FROM assign_to a JOIN category c ON c.category_name = a.category_name WHERE a.pid = p.pid)
