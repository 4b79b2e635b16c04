WITH valid AS (
    SELECT f.seq, f.city, f.state, f.population::INT AS new_population
    FROM change_requests f
    WHERE f.form = 'population'
      AND f.city <> '' AND f.state <> '' AND f.population <> ''
      AND regexp_full_match(f.population, '[0-9]+') AND length(f.population) <= 9
      AND EXISTS (SELECT 1 FROM city c WHERE c.city_name = f.city AND c.state = f.state)
),
latest AS (
    SELECT city, state, new_population FROM valid v
    WHERE seq = (SELECT max(seq) FROM valid w WHERE w.city = v.city AND w.state = v.state)
),
new_city AS (
    SELECT c.city_name, c.state,
           CASE WHEN l.city IS NOT NULL THEN l.new_population ELSE c.population END AS population
    FROM city c LEFT JOIN latest l ON l.city = c.city_name AND l.state = c.state
),
priced AS (
    SELECT year(s.time_stamp) AS y, c.population,
           coalesce(d.dis_price, p.retail_price) * s.quantity AS revenue
    FROM sale s
    JOIN store st ON st.store_number = s.store_number
    JOIN new_city c ON c.city_name = st.city_name AND c.state = st.state
    JOIN product p ON p.pid = s.pid
    LEFT JOIN have_discount d ON d.pid = s.pid AND d.time_stamp = s.time_stamp
    WHERE year(s.time_stamp) BETWEEN 2016 AND 2022
),
small AS (SELECT y, sum(revenue) AS r FROM priced WHERE population < 3700000 GROUP BY y),
medium AS (SELECT y, sum(revenue) AS r FROM priced WHERE population >= 3700000 AND population < 6700000 GROUP BY y),
large AS (SELECT y, sum(revenue) AS r FROM priced WHERE population >= 6700000 AND population < 9000000 GROUP BY y),
xlarge AS (SELECT y, sum(revenue) AS r FROM priced WHERE population >= 9000000 GROUP BY y)
SELECT small.y::INT AS year,
       small.r::DECIMAL(38,2) AS revenue_1, medium.r::DECIMAL(38,2) AS revenue_2,
       large.r::DECIMAL(38,2) AS revenue_3, xlarge.r::DECIMAL(38,2) AS revenue_4
FROM small JOIN medium USING (y) JOIN large USING (y) JOIN xlarge USING (y)
ORDER BY 1
