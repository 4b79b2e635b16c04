WITH members AS (
    SELECT DISTINCT pid, category_name FROM assign_to WHERE category_name IN (SELECT category_name FROM category)
),
calendar AS (SELECT isodow(time_stamp) AS weekday, count(*) AS calendar_days FROM sale_date GROUP BY 1),
units AS (
    SELECT m.category_name, isodow(s.time_stamp) AS weekday, sum(s.quantity) AS units
    FROM sale s JOIN members m ON m.pid = s.pid GROUP BY 1, 2
)
SELECT u.category_name, u.weekday::INT AS weekday, u.units::BIGINT AS units,
       coalesce(c.calendar_days, 0)::BIGINT AS calendar_days,
       CASE WHEN c.calendar_days > 0 THEN u.units / c.calendar_days END::DOUBLE AS avg_units
FROM units u LEFT JOIN calendar c ON c.weekday = u.weekday
