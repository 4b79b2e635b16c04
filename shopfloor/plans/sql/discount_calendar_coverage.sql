WITH sold AS (
    SELECT DISTINCT pid, time_stamp FROM sale
    WHERE time_stamp IS NOT NULL AND pid IN (SELECT pid FROM product WHERE pid IS NOT NULL)
), offered AS (
    SELECT pid, time_stamp, bool_or(coalesce(dis_price > 0, false)) AS positive
    FROM have_discount
    WHERE time_stamp IS NOT NULL AND pid IN (SELECT pid FROM product WHERE pid IS NOT NULL)
    GROUP BY pid, time_stamp
), days AS (
    SELECT coalesce(s.pid, o.pid) AS pid,
           coalesce(s.time_stamp, o.time_stamp) AS time_stamp,
           s.pid IS NOT NULL AS sold,
           o.pid IS NOT NULL AS offered,
           coalesce(o.positive, false)
             AND EXISTS (SELECT 1 FROM sale_date c WHERE c.time_stamp = coalesce(s.time_stamp, o.time_stamp)) AS charged
    FROM sold s FULL OUTER JOIN offered o ON s.pid = o.pid AND s.time_stamp = o.time_stamp
)
SELECT pid,
       CAST(date_trunc('month', time_stamp) AS DATE) AS month,
       count(*) FILTER (WHERE offered)::BIGINT AS discount_days,
       count(*) FILTER (WHERE charged)::BIGINT AS chargeable_discount_days,
       count(*) FILTER (WHERE sold)::BIGINT AS sale_days,
       count(*) FILTER (WHERE sold AND offered)::BIGINT AS sale_days_with_discount,
       count(*) FILTER (WHERE sold AND charged)::BIGINT AS sale_days_charged_discount
FROM days
GROUP BY 1, 2
