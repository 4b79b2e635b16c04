WITH priced AS (
    SELECT s.store_number, s.pid, s.time_stamp, s.quantity,
           coalesce(d.dis_price > 0, false) AS discounted,
           CASE WHEN d.dis_price > 0 THEN d.dis_price ELSE p.retail_price END * s.quantity AS revenue
    FROM sale s
    JOIN product p ON p.pid = s.pid
    LEFT JOIN (SELECT * FROM have_discount WHERE time_stamp IN (SELECT time_stamp FROM sale_date)) d
           ON d.pid = s.pid AND d.time_stamp = s.time_stamp
)
SELECT store_number, time_stamp, sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(38,2) AS revenue
FROM priced GROUP BY store_number, time_stamp
