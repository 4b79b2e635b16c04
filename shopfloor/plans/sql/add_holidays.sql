WITH forms AS (
    SELECT seq, date, name,
           regexp_full_match(coalesce(date, ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS shaped
    FROM change_requests WHERE form = 'holiday'
),
parts AS (
    SELECT *,
           CASE WHEN shaped THEN split_part(date, '-', 1)::INT END AS y,
           CASE WHEN shaped THEN split_part(date, '-', 2)::INT END AS m,
           CASE WHEN shaped THEN split_part(date, '-', 3)::INT END AS d
    FROM forms
),
valid AS (
    SELECT seq, name, make_date(y, m, d) AS day
    FROM parts
    WHERE date <> '' AND name <> '' AND length(name) <= 50
      AND shaped AND y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1 AND d <= day(last_day(make_date(greatest(y, 1), least(greatest(m, 1), 12), 1)))
),
fresh AS (SELECT * FROM valid WHERE day NOT IN (SELECT time_stamp FROM holiday)),
first_per_day AS (SELECT day, min(seq) AS seq FROM fresh GROUP BY day)
SELECT time_stamp, holiday_name FROM holiday
UNION ALL
SELECT f.day, f.name FROM fresh f JOIN first_per_day w ON w.day = f.day AND w.seq = f.seq
