WITH pairs AS (SELECT pid, category_name, count(*) AS copies FROM assign_to GROUP BY 1, 2),
flagged AS (
    SELECT pid, category_name,
           category_name NOT IN (SELECT category_name FROM category) AS unknown_category,
           pid NOT IN (SELECT pid FROM product) AS unknown_product,
           copies > 1 AS repeated, copies::BIGINT AS copies
    FROM pairs
)
SELECT * FROM flagged WHERE unknown_category OR unknown_product OR repeated
