WITH priced AS (
    SELECT s.pid, s.time_stamp, s.quantity,
           CASE WHEN d.dis_price > 0 THEN d.dis_price ELSE p.retail_price END * s.quantity AS revenue
    FROM sale s
    JOIN product p ON p.pid = s.pid
    LEFT JOIN (SELECT * FROM have_discount WHERE time_stamp IN (SELECT time_stamp FROM sale_date)) d
           ON d.pid = s.pid AND d.time_stamp = s.time_stamp
    WHERE s.time_stamp IS NOT NULL AND s.quantity IS NOT NULL
), members AS (
    SELECT DISTINCT a.pid, a.category_name FROM assign_to a JOIN category c ON c.category_name = a.category_name
), totals AS (
    SELECT m.category_name, year(x.time_stamp)::INT AS year,
           count(*)::BIGINT AS rows,
           count(*) FILTER (WHERE x.quantity >= 10)::BIGINT AS bulk_rows,
           sum(x.quantity)::BIGINT AS units,
           coalesce(sum(x.quantity) FILTER (WHERE x.quantity >= 10), 0)::BIGINT AS bulk_units,
           sum(x.revenue)::DECIMAL(38,2) AS revenue,
           coalesce(sum(x.revenue) FILTER (WHERE x.quantity >= 10), 0)::DECIMAL(38,2) AS bulk_revenue
    FROM priced x JOIN members m ON m.pid = x.pid
    GROUP BY 1, 2
)
SELECT *,
       CASE WHEN units = 0 THEN NULL ELSE bulk_units::DOUBLE / units END AS bulk_unit_share,
       CASE WHEN revenue = 0 THEN NULL ELSE bulk_revenue::DOUBLE / revenue::DOUBLE END AS bulk_revenue_share
FROM totals
