WITH valid AS (
    SELECT f.city AS city_name, f.state, f.population::INT AS population, f.seq
    FROM change_requests f
    WHERE f.form = 'population'
      AND f.city <> '' AND f.state <> '' AND f.population <> ''
      AND regexp_full_match(f.population, '[0-9]+') AND length(f.population) <= 9
      AND EXISTS (SELECT 1 FROM city c WHERE c.city_name = f.city AND c.state = f.state)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city_name, state ORDER BY seq NULLS FIRST) AS n
    FROM (SELECT city_name, state, population, NULL AS seq FROM city UNION ALL SELECT * FROM valid)
),
starts AS (
    SELECT a.* FROM numbered a
    LEFT JOIN numbered b ON b.city_name = a.city_name AND b.state = a.state AND b.n = a.n - 1
    WHERE a.n = 1 OR a.population IS DISTINCT FROM b.population
)
SELECT city_name, state, population, seq::BIGINT AS from_seq,
       (SELECT min(b.seq) FROM starts b WHERE b.city_name = a.city_name AND b.state = a.state AND b.n > a.n)::BIGINT AS to_seq
FROM starts a
