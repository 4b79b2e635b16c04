WITH members AS (
    SELECT DISTINCT pid, category_name FROM assign_to WHERE category_name IN (SELECT category_name FROM category)
),
priced AS (
    SELECT s.pid, year(s.time_stamp) AS year,
           p.retail_price * s.quantity AS retail_value,
           CASE WHEN d.dis_price > 0 THEN d.dis_price ELSE p.retail_price END * s.quantity AS revenue
    FROM sale s
    JOIN product p ON p.pid = s.pid
    LEFT JOIN (SELECT * FROM have_discount WHERE time_stamp IN (SELECT time_stamp FROM sale_date)) d
           ON d.pid = s.pid AND d.time_stamp = s.time_stamp
)
SELECT m.category_name, p.year::INT AS year,
       sum(p.retail_value)::DECIMAL(38,2) AS retail_value,
       sum(p.revenue)::DECIMAL(38,2) AS revenue,
       (sum(p.retail_value) - sum(p.revenue))::DECIMAL(38,2) AS discount_cost
FROM priced p JOIN members m ON m.pid = p.pid
GROUP BY 1, 2
