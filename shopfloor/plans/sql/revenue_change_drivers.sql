WITH priced AS (
    SELECT s.pid, year(s.time_stamp) AS year, s.quantity,
           (CASE WHEN d.dis_price > 0 THEN d.dis_price ELSE p.retail_price END * s.quantity)::DECIMAL(38,2) AS revenue
    FROM sale s
    JOIN product p ON p.pid = s.pid
    LEFT JOIN (SELECT * FROM have_discount WHERE time_stamp IN (SELECT time_stamp FROM sale_date)) d
           ON d.pid = s.pid AND d.time_stamp = s.time_stamp
),
members AS (SELECT DISTINCT pid, category_name FROM assign_to WHERE category_name IN (SELECT category_name FROM category)),
yearly AS (
    SELECT m.category_name, p.pid, p.year, sum(p.quantity) AS units, sum(p.revenue)::DOUBLE AS revenue, sum(p.revenue)::DECIMAL(38,2) AS exact
    FROM priced p JOIN members m ON m.pid = p.pid WHERE p.revenue IS NOT NULL GROUP BY ALL
),
totals AS (SELECT category_name, year, sum(exact) AS revenue FROM yearly GROUP BY ALL),
effects AS (
    SELECT coalesce(n.category_name, o.category_name) AS category_name, coalesce(n.year, o.year + 1) AS year,
           coalesce(o.units, 0) AS u0, coalesce(o.revenue, 0) AS r0, coalesce(n.units, 0) AS u1, coalesce(n.revenue, 0) AS r1
    FROM yearly n FULL JOIN yearly o ON o.category_name = n.category_name AND o.pid = n.pid AND o.year = n.year - 1
)
SELECT n.category_name, n.year::INT AS year, o.revenue::DECIMAL(38,2) AS previous_revenue, n.revenue::DECIMAL(38,2) AS revenue,
       coalesce(sum((e.u1 - e.u0) * e.r0 / e.u0) FILTER (WHERE e.u0 > 0 AND e.u1 > 0), 0)::DOUBLE AS volume_effect,
       coalesce(sum(e.r1 - e.u1 * e.r0 / e.u0) FILTER (WHERE e.u0 > 0 AND e.u1 > 0), 0)::DOUBLE AS price_effect,
       coalesce(sum(e.r1 - e.r0) FILTER (WHERE NOT (e.u0 > 0 AND e.u1 > 0)), 0)::DOUBLE AS range_effect
FROM totals n
JOIN totals o ON o.category_name = n.category_name AND o.year = n.year - 1
JOIN effects e ON e.category_name = n.category_name AND e.year = n.year
GROUP BY n.category_name, n.year, o.revenue, n.revenue
