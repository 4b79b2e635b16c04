WITH members AS (
    SELECT DISTINCT pid, category_name FROM assign_to WHERE category_name IN (SELECT category_name FROM category)
)
SELECT s.store_number, year(s.time_stamp)::INT AS year, count(DISTINCT s.pid)::BIGINT AS products,
       count(DISTINCT m.category_name)::BIGINT AS categories
FROM sale s LEFT JOIN members m ON m.pid = s.pid
GROUP BY 1, 2
