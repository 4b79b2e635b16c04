SELECT pid, time_stamp, count(*)::BIGINT AS rows, count(DISTINCT dis_price)::BIGINT AS distinct_prices,
       min(dis_price) AS min_price, max(dis_price) AS max_price
FROM have_discount GROUP BY pid, time_stamp HAVING count(*) >= 2
