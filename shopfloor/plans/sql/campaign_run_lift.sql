WITH camp AS (SELECT DISTINCT description, time_stamp FROM have_camp WHERE time_stamp IS NOT NULL),
starts AS (
    SELECT a.description, a.time_stamp AS first_day FROM camp a
    WHERE NOT EXISTS (SELECT 1 FROM camp b WHERE b.description = a.description AND b.time_stamp = a.time_stamp - 1)
),
runs AS (
    SELECT s.description, s.first_day,
           (SELECT min(e.time_stamp) FROM camp e
            WHERE e.description = s.description AND e.time_stamp >= s.first_day
              AND NOT EXISTS (SELECT 1 FROM camp n WHERE n.description = e.description AND n.time_stamp = e.time_stamp + 1)) AS last_day
    FROM starts s
),
calendar AS (
    SELECT c.time_stamp, coalesce(sum(s.quantity), 0)::BIGINT AS units
    FROM (SELECT DISTINCT time_stamp FROM sale_date) c LEFT JOIN sale s ON s.time_stamp = c.time_stamp GROUP BY c.time_stamp
),
counted AS (
    SELECT r.description, r.first_day, c.units,
           (SELECT avg(q.units) FROM calendar q
            WHERE q.time_stamp BETWEEN r.first_day - 28 AND r.first_day - 1
              AND dayofweek(q.time_stamp) = dayofweek(c.time_stamp)
              AND q.time_stamp NOT IN (SELECT time_stamp FROM camp)) AS usual
    FROM runs r JOIN calendar c ON c.time_stamp BETWEEN r.first_day AND r.last_day
),
summed AS (
    SELECT r.description, r.first_day, r.last_day, count(c.units) AS days, coalesce(sum(c.units), 0)::BIGINT AS units,
           CASE WHEN count(c.units) = 0 THEN 0.0 WHEN count(c.usual) = count(c.units) THEN sum(c.usual) END AS expected
    FROM runs r LEFT JOIN counted c ON c.description = r.description AND c.first_day = r.first_day
    GROUP BY r.description, r.first_day, r.last_day
)
SELECT description, first_day, last_day, days, units, expected::DOUBLE AS expected, (units / nullif(expected, 0))::DOUBLE AS lift FROM summed
