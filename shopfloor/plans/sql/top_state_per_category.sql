WITH units AS (
    SELECT a.category_name, st.state, sum(s.quantity) AS n
    FROM sale s
    JOIN store st ON st.store_number = s.store_number
    JOIN assign_to a ON a.pid = s.pid
    WHERE year(s.time_stamp) = 2021 AND month(s.time_stamp) = 6
    GROUP BY 1, 2
)
SELECT category_name, state, n::BIGINT AS number_of_unit
FROM units u
WHERE n IS NOT DISTINCT FROM (SELECT max(n) FROM units v WHERE v.category_name = u.category_name)
ORDER BY 1, 2
