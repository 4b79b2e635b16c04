WITH names AS (SELECT description FROM ad_camp UNION SELECT description FROM have_camp),
runs AS (SELECT DISTINCT description, time_stamp FROM have_camp)
SELECT n.description,
       n.description IN (SELECT description FROM ad_camp) AS known,
       (SELECT count(*) FROM runs r WHERE r.description = n.description)::BIGINT AS run_days,
       (SELECT count(*) FROM runs r WHERE r.description = n.description
          AND r.time_stamp IN (SELECT time_stamp FROM sale_date))::BIGINT AS days_in_calendar,
       (SELECT min(time_stamp) FROM runs r WHERE r.description = n.description) AS first_day,
       (SELECT max(time_stamp) FROM runs r WHERE r.description = n.description) AS last_day
FROM names n
