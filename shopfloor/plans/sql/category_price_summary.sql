SELECT a.category_name,
       count(*)::BIGINT AS total_quantity,
       max(p.retail_price) AS max_retail_price,
       min(p.retail_price) AS min_retail_price,
       avg(p.retail_price)::DOUBLE AS average_retail_price
FROM assign_to a
JOIN product p ON p.pid = a.pid
WHERE a.category_name IN (SELECT category_name FROM category)
GROUP BY a.category_name
ORDER BY a.category_name
