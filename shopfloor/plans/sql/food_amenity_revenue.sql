WITH priced AS (
    SELECT s.store_number, s.pid, s.time_stamp, s.quantity,
           coalesce(d.dis_price > 0, false) AS discounted,
           CASE WHEN d.dis_price > 0 THEN d.dis_price ELSE p.retail_price END * s.quantity AS revenue
    FROM sale s
    JOIN product p ON p.pid = s.pid
    LEFT JOIN (SELECT * FROM have_discount WHERE time_stamp IN (SELECT time_stamp FROM sale_date)) d
           ON d.pid = s.pid AND d.time_stamp = s.time_stamp
),
located AS (
    SELECT year(p.time_stamp)::INT AS year,
           coalesce(st.restaurant, false) OR coalesce(st.snack_bar, false) AS has_food,
           p.store_number, p.revenue
    FROM priced p JOIN store st ON st.store_number = p.store_number
)
SELECT year, has_food, count(DISTINCT store_number)::BIGINT AS stores, sum(revenue)::DECIMAL(38,2) AS revenue,
       sum(revenue)::DOUBLE / count(DISTINCT store_number) AS revenue_per_store
FROM located GROUP BY 1, 2
