WITH anchor AS (SELECT year(max(time_stamp)) * 12 + month(max(time_stamp)) AS m FROM sale_date),
priced AS (
    SELECT strftime(s.time_stamp, '%Y-%m') AS month, st.time_limit,
           coalesce(d.dis_price, p.retail_price) * s.quantity AS revenue
    FROM sale s
    JOIN store st ON st.store_number = s.store_number
    JOIN product p ON p.pid = s.pid
    LEFT JOIN have_discount d ON d.pid = s.pid AND d.time_stamp = s.time_stamp
    WHERE year(s.time_stamp) * 12 + month(s.time_stamp) >= (SELECT m FROM anchor) - 11
),
t0 AS (SELECT month, sum(revenue) AS r FROM priced WHERE time_limit = 0 GROUP BY month),
t30 AS (SELECT month, sum(revenue) AS r FROM priced WHERE time_limit = 30 GROUP BY month),
t45 AS (SELECT month, sum(revenue) AS r FROM priced WHERE time_limit = 45 GROUP BY month),
t60 AS (SELECT month, sum(revenue) AS r FROM priced WHERE time_limit = 60 GROUP BY month)
SELECT t0.month, t0.r::DECIMAL(38,2) AS revenue_1, t30.r::DECIMAL(38,2) AS revenue_2,
       t45.r::DECIMAL(38,2) AS revenue_3, t60.r::DECIMAL(38,2) AS revenue_4
FROM t0 JOIN t30 USING (month) JOIN t45 USING (month) JOIN t60 USING (month)
ORDER BY 1
