SELECT a.category_name AS category,
       CASE WHEN st.restaurant = false THEN 'Non-restaurant' ELSE 'Restaurant' END AS store_type,
       sum(s.quantity)::BIGINT AS quantity_sold
FROM sale s
JOIN store st ON st.store_number = s.store_number
JOIN assign_to a ON a.pid = s.pid
WHERE a.category_name IN (SELECT category_name FROM category)
GROUP BY a.category_name, st.restaurant
ORDER BY a.category_name, st.restaurant NULLS LAST
