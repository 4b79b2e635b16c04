WITH daily AS (
    SELECT store_number, time_stamp, coalesce(sum(quantity), 0) AS units FROM sale GROUP BY 1, 2
)
SELECT a.store_number, a.time_stamp, a.units::BIGINT AS units,
       (SELECT sum(b.units) FROM daily b
        WHERE b.store_number = a.store_number AND b.time_stamp BETWEEN a.time_stamp - 6 AND a.time_stamp) / 7.0 AS avg_7d
FROM daily a
