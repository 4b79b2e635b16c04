WITH stores AS (
    SELECT 'store' AS source, store_number AS id, city_name AS old_name, state AS old_state FROM store s
    WHERE NOT EXISTS (SELECT 1 FROM city c WHERE c.city_name = s.city_name AND c.state = s.state)
),
products AS (
    SELECT DISTINCT 'assign_to' AS source, pid AS id, category_name AS old_name, NULL::VARCHAR AS old_state FROM assign_to a
    WHERE NOT EXISTS (SELECT 1 FROM category c WHERE c.category_name = a.category_name)
),
fitting AS (
    SELECT s.source, s.id, s.old_name, s.old_state, count(c.city_name) AS candidates, min(c.city_name) AS new_name, min(c.state) AS new_state
    FROM stores s LEFT JOIN city c
      ON lower(trim(c.city_name, ' ')) = lower(trim(s.old_name, ' ')) AND lower(trim(c.state, ' ')) = lower(trim(s.old_state, ' '))
    GROUP BY ALL
    UNION ALL
    SELECT p.source, p.id, p.old_name, p.old_state, count(c.category_name), min(c.category_name), NULL
    FROM products p LEFT JOIN category c ON lower(trim(c.category_name, ' ')) = lower(trim(p.old_name, ' '))
    GROUP BY ALL
)
SELECT source, id, old_name, old_state, candidates,
       CASE WHEN candidates = 1 THEN new_name END AS new_name, CASE WHEN candidates = 1 THEN new_state END AS new_state
FROM fitting
