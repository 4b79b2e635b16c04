WITH priced AS (
    SELECT s.store_number, s.time_stamp, s.quantity,
           CASE WHEN d.dis_price > 0 THEN d.dis_price ELSE p.retail_price END * s.quantity AS revenue
    FROM sale s
    JOIN product p ON p.pid = s.pid
    LEFT JOIN (SELECT * FROM have_discount WHERE time_stamp IN (SELECT time_stamp FROM sale_date)) d
           ON d.pid = s.pid AND d.time_stamp = s.time_stamp
    WHERE s.time_stamp IS NOT NULL AND s.quantity IS NOT NULL
)
SELECT store_number,
       strftime(time_stamp, '%Y-%m') AS month,
       count(*) FILTER (WHERE quantity < 0)::BIGINT AS return_rows,
       (-sum(quantity) FILTER (WHERE quantity < 0))::BIGINT AS returned_units,
       (-sum(revenue) FILTER (WHERE quantity < 0))::DECIMAL(38,2) AS returned_value,
       coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0)::BIGINT AS sold_units,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) = 0 THEN NULL
            ELSE (-sum(quantity) FILTER (WHERE quantity < 0))::DOUBLE / sum(quantity) FILTER (WHERE quantity > 0) END
         AS return_share
FROM priced
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE quantity < 0) > 0
