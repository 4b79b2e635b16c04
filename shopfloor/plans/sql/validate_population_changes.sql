WITH forms AS (SELECT * FROM change_requests WHERE form = 'population'),
reasoned AS (
    SELECT f.seq, f.city, f.state, f.population,
           CASE WHEN f.city IS NULL OR f.city = '' OR f.state IS NULL OR f.state = ''
                     OR f.population IS NULL OR f.population = '' THEN 'missing_field'
                WHEN NOT regexp_full_match(f.population, '[0-9]+') THEN 'not_an_integer'
                WHEN NOT EXISTS (SELECT 1 FROM city c WHERE c.city_name = f.city AND c.state = f.state) THEN 'unknown_city'
                WHEN length(f.population) > 9 THEN 'too_many_digits' END AS reason
    FROM forms f
)
SELECT seq, city, state, population,
       CASE WHEN reason IS NULL THEN population::INT END AS new_population, reason
FROM reasoned
