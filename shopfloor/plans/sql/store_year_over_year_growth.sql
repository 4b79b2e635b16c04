WITH priced AS (
    SELECT s.store_number, s.pid, s.time_stamp, s.quantity,
           coalesce(d.dis_price > 0, false) AS discounted,
           CASE WHEN d.dis_price > 0 THEN d.dis_price ELSE p.retail_price END * s.quantity AS revenue
    FROM sale s
    JOIN product p ON p.pid = s.pid
    LEFT JOIN (SELECT * FROM have_discount WHERE time_stamp IN (SELECT time_stamp FROM sale_date)) d
           ON d.pid = s.pid AND d.time_stamp = s.time_stamp
),
yearly AS (
    SELECT p.store_number, year(p.time_stamp)::INT AS sales_year, sum(p.revenue)::DECIMAL(38,2) AS revenue
    FROM priced p JOIN store st ON st.store_number = p.store_number
    GROUP BY 1, 2
)
SELECT a.store_number, a.sales_year, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0 AND a.revenue IS NOT NULL
            THEN (a.revenue::DOUBLE - b.revenue::DOUBLE) / b.revenue::DOUBLE END AS growth
FROM yearly a LEFT JOIN yearly b ON b.store_number = a.store_number AND b.sales_year = a.sales_year - 1
