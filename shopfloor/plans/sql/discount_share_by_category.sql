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
totals AS (
    SELECT m.category_name, sum(p.quantity) AS total_units,
           sum(CASE WHEN p.discounted THEN p.quantity ELSE 0 END) AS discounted_units
    FROM priced p JOIN members m ON m.pid = p.pid GROUP BY 1
)
SELECT category_name, total_units::BIGINT AS total_units, discounted_units::BIGINT AS discounted_units,
       CASE WHEN total_units <> 0 THEN discounted_units / total_units END::DOUBLE AS share
FROM totals
