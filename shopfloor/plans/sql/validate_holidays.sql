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
checked AS (
    SELECT *,
           CASE WHEN shaped AND y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1
                     AND d <= day(last_day(make_date(greatest(y, 1), least(greatest(m, 1), 12), 1)))
                THEN make_date(y, m, d) END AS real_date
    FROM parts
),
reasoned AS (
    SELECT seq, date, name, real_date,
           CASE WHEN date IS NULL OR date = '' OR name IS NULL OR name = '' THEN 'missing_field'
                WHEN length(name) > 50 THEN 'name_too_long'
                WHEN real_date IS NULL THEN 'invalid_date' END AS reason
    FROM checked
)
SELECT seq, date, name, CASE WHEN reason IS NULL THEN real_date END AS parsed_date, reason FROM reasoned
