WITH members AS (SELECT DISTINCT pid FROM assign_to WHERE category_name = 'Outdoor Furniture'),
counted AS (SELECT * FROM sale WHERE pid IN (SELECT pid FROM members)),
per_year AS (SELECT year(time_stamp) AS y, sum(quantity) AS total FROM counted GROUP BY 1),
on_day AS (
    SELECT year(time_stamp) AS y, sum(quantity) AS units FROM counted
    WHERE month(time_stamp) = 2 AND day(time_stamp) = 2 GROUP BY 1
)
SELECT per_year.y::INT AS year,
       per_year.total::BIGINT AS total_sale,
       round(per_year.total::DECIMAL(20,0) / 365, 4)::DECIMAL(24,4) AS daily_sale,
       on_day.units::BIGINT AS groundhog_sale
FROM per_year JOIN on_day ON on_day.y = per_year.y
ORDER BY 1
