WITH holiday_forms AS (
    SELECT seq, date, name,
           regexp_full_match(coalesce(date, ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS shaped
    FROM change_requests WHERE form = 'holiday'
),
parts AS (
    SELECT *,
           CASE WHEN shaped THEN split_part(date, '-', 1)::INT END AS y,
           CASE WHEN shaped THEN split_part(date, '-', 2)::INT END AS m,
           CASE WHEN shaped THEN split_part(date, '-', 3)::INT END AS d
    FROM holiday_forms
),
checked AS (
    SELECT seq,
           CASE WHEN date IS NULL OR date = '' OR name IS NULL OR name = '' THEN 'missing_field'
                WHEN length(name) > 50 THEN 'name_too_long'
                WHEN NOT (shaped AND y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1
                          AND d <= day(last_day(make_date(greatest(y, 1), least(greatest(m, 1), 12), 1)))) THEN 'invalid_date' END AS reason,
           CASE WHEN shaped AND y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1
                     AND d <= day(last_day(make_date(greatest(y, 1), least(greatest(m, 1), 12), 1))) THEN make_date(y, m, d) END AS day
    FROM parts
),
valid AS (SELECT seq, day FROM checked WHERE reason IS NULL),
winners AS (
    SELECT min(seq) AS seq FROM valid WHERE day NOT IN (SELECT time_stamp FROM holiday) GROUP BY day
),
population_checked AS (
    SELECT f.seq,
           CASE WHEN f.city IS NULL OR f.city = '' OR f.state IS NULL OR f.state = ''
                     OR f.population IS NULL OR f.population = '' THEN 'missing_field'
                WHEN NOT regexp_full_match(f.population, '[0-9]+') THEN 'not_an_integer'
                WHEN NOT EXISTS (SELECT 1 FROM city c WHERE c.city_name = f.city AND c.state = f.state) THEN 'unknown_city'
                WHEN length(f.population) > 9 THEN 'too_many_digits' END AS reason
    FROM change_requests f WHERE f.form = 'population'
)
SELECT seq, 'holiday' AS form, reason FROM checked WHERE reason IS NOT NULL
UNION ALL SELECT seq, 'holiday', 'duplicate_date' FROM valid WHERE seq NOT IN (SELECT seq FROM winners)
UNION ALL SELECT seq, 'population', reason FROM population_checked WHERE reason IS NOT NULL
