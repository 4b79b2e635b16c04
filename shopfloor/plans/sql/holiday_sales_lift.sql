WITH daily AS (SELECT time_stamp, sum(quantity) AS units FROM sale GROUP BY 1),
measured AS (
    SELECT h.time_stamp, h.holiday_name,
           coalesce((SELECT sum(units) FROM daily d WHERE d.time_stamp = h.time_stamp), 0) AS units,
           coalesce((SELECT sum(units) FROM daily d
                     WHERE d.time_stamp BETWEEN h.time_stamp - 7 AND h.time_stamp + 7
                       AND d.time_stamp <> h.time_stamp), 0) / 14.0 AS baseline
    FROM holiday h
)
SELECT time_stamp, holiday_name, units::BIGINT AS units, baseline::DOUBLE AS baseline,
       CASE WHEN baseline <> 0 THEN units / baseline END::DOUBLE AS lift
FROM measured
