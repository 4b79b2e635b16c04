WITH weekly AS (
    SELECT CAST(date_trunc('week', time_stamp) AS DATE) AS week_start,
           count(*)::BIGINT AS sale_rows,
           sum(quantity)::BIGINT AS units,
           min(time_stamp) AS first_day,
           max(time_stamp) AS last_day
    FROM sale WHERE time_stamp IS NOT NULL
    GROUP BY 1
), full_weeks AS (
    SELECT week_start, weekofyear(week_start)::INT AS week_of_year, sale_rows, units
    FROM weekly
    WHERE week_start >= (SELECT min(first_day) FROM weekly)
      AND week_start + INTERVAL 6 DAY <= (SELECT max(last_day) FROM weekly)
), compared AS (
    SELECT *, median(sale_rows) OVER (PARTITION BY week_of_year)::DOUBLE AS typical_rows
    FROM full_weeks
)
SELECT week_start, week_of_year, sale_rows, units, typical_rows, sale_rows / typical_rows AS row_ratio
FROM compared
WHERE sale_rows / typical_rows < 0.5
