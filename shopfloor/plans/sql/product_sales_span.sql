SELECT s.pid, s.pid IN (SELECT pid FROM product) AS known, min(s.time_stamp) AS first_day, max(s.time_stamp) AS last_day,
       count(DISTINCT s.time_stamp)::BIGINT AS selling_days, sum(s.quantity)::BIGINT AS units
FROM sale s GROUP BY s.pid
