WITH located AS (
    SELECT s.*, year(s.time_stamp)::INT AS year, p.retail_price, c.city_name IS NOT NULL AS known, c.population,
           EXISTS (SELECT 1 FROM sale_date k WHERE k.time_stamp = s.time_stamp) AS in_calendar
    FROM sale s JOIN product p USING (pid) JOIN store st USING (store_number)
    LEFT JOIN city c ON c.city_name = st.city_name AND c.state = st.state
),
store_rule AS (
    SELECT year, in_calendar, sum(CASE WHEN d.dis_price > 0 THEN d.dis_price ELSE retail_price END * quantity) AS r
    FROM located l LEFT JOIN have_discount d ON d.pid = l.pid AND d.time_stamp = l.time_stamp AND l.in_calendar
    GROUP BY ALL
),
city_rule AS (
    SELECT year, in_calendar, known,
           CASE WHEN population < 3700000 THEN 1 WHEN population < 6700000 THEN 2
                WHEN population < 9000000 THEN 3 WHEN population >= 9000000 THEN 4 END AS band,
           sum(coalesce(d.dis_price, retail_price) * quantity) AS r
    FROM located l LEFT JOIN have_discount d ON d.pid = l.pid AND d.time_stamp = l.time_stamp
    GROUP BY ALL
),
complete AS (SELECT year, count(DISTINCT band) = 4 AS whole FROM city_rule GROUP BY year),
steps AS (
    SELECT year, 'store_report' AS step, r FROM store_rule
    UNION ALL SELECT year, CASE WHEN in_calendar THEN 'nonpositive_discount' ELSE 'day_not_in_calendar' END, -r FROM store_rule
    UNION ALL SELECT year, CASE WHEN in_calendar THEN 'nonpositive_discount' ELSE 'day_not_in_calendar' END, r FROM city_rule
    UNION ALL SELECT year, 'no_city', -r FROM city_rule WHERE NOT known
    UNION ALL SELECT year, 'no_population', -r FROM city_rule WHERE known AND band IS NULL
    UNION ALL SELECT year, CASE WHEN whole THEN 'city_report' ELSE 'incomplete_year' END, CASE WHEN whole THEN r ELSE -r END
              FROM city_rule JOIN complete USING (year) WHERE band IS NOT NULL
    UNION ALL SELECT year, step, 0 FROM complete, (SELECT unnest(['store_report', 'nonpositive_discount', 'day_not_in_calendar', 'no_city', 'no_population', 'incomplete_year', 'city_report']) AS step)
)
SELECT year, step, coalesce(sum(r), 0)::DECIMAL(38,2) AS amount FROM steps GROUP BY year, step
