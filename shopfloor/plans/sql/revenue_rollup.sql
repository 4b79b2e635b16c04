WITH priced AS (
    SELECT s.store_number, s.pid, s.time_stamp, s.quantity,
           coalesce(d.dis_price > 0, false) AS discounted,
           CASE WHEN d.dis_price > 0 THEN d.dis_price ELSE p.retail_price END * s.quantity AS revenue
    FROM sale s
    JOIN product p ON p.pid = s.pid
    LEFT JOIN (SELECT * FROM have_discount WHERE time_stamp IN (SELECT time_stamp FROM sale_date)) d
           ON d.pid = s.pid AND d.time_stamp = s.time_stamp
), members AS (
    SELECT DISTINCT pid, category_name FROM assign_to WHERE category_name IN (SELECT category_name FROM category)
),
facts AS (
    SELECT st.state, m.category_name, year(p.time_stamp)::INT AS year, p.revenue
    FROM priced p JOIN store st ON st.store_number = p.store_number JOIN members m ON m.pid = p.pid
)
SELECT 'state_category_year' AS level, state, category_name, year, sum(revenue)::DECIMAL(38,2) AS revenue FROM facts GROUP BY 2, 3, 4
UNION ALL SELECT 'state_category', state, category_name, NULL, sum(revenue)::DECIMAL(38,2) FROM facts GROUP BY 2, 3
UNION ALL SELECT 'state', state, NULL, NULL, sum(revenue)::DECIMAL(38,2) FROM facts GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, NULL, sum(revenue)::DECIMAL(38,2) FROM facts
