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
per_product AS (SELECT pid, sum(revenue)::DECIMAL(38,2) AS revenue FROM priced GROUP BY pid),
ranked AS (
    SELECT m.category_name, r.pid, r.revenue,
           row_number() OVER (PARTITION BY m.category_name ORDER BY r.revenue DESC NULLS LAST, r.pid) AS position
    FROM per_product r JOIN members m ON m.pid = r.pid
)
SELECT r.category_name, r.position::INT AS position, r.pid, p.product_name, r.revenue
FROM ranked r JOIN product p ON p.pid = r.pid
WHERE r.position <= 10
