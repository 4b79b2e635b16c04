WITH days AS (SELECT time_stamp FROM sale UNION SELECT time_stamp FROM have_discount)
SELECT d.time_stamp,
       (SELECT count(*) FROM sale s WHERE s.time_stamp = d.time_stamp)::BIGINT AS sale_rows,
       (SELECT count(*) FROM have_discount h WHERE h.time_stamp = d.time_stamp)::BIGINT AS discount_rows
FROM days d
WHERE d.time_stamp NOT IN (SELECT time_stamp FROM sale_date)
