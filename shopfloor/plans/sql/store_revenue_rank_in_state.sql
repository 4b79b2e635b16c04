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
    SELECT st.state, year(p.time_stamp)::INT AS sales_year, p.store_number, sum(p.revenue)::DECIMAL(38,2) AS revenue
    FROM priced p JOIN store st ON st.store_number = p.store_number
    GROUP BY 1, 2, 3
)
SELECT a.state, a.sales_year, a.store_number, a.revenue,
       (1 + (SELECT count(*) FROM yearly b
             WHERE b.state = a.state AND b.sales_year = a.sales_year
               AND (b.revenue > a.revenue OR (a.revenue IS NULL AND b.revenue IS NOT NULL))))::INT AS rank_in_state,
       (SELECT count(*) FROM yearly b WHERE b.state = a.state AND b.sales_year = a.sales_year)::BIGINT AS stores_in_state
FROM yearly a
