WITH banded AS (
    SELECT year(s.time_stamp)::INT AS year, s.store_number,
           CASE WHEN c.population < 3700000 THEN 1 WHEN c.population < 6700000 THEN 2
                WHEN c.population < 9000000 THEN 3 WHEN c.population >= 9000000 THEN 4 END AS band,
           coalesce(d.dis_price, p.retail_price) * s.quantity AS revenue
    FROM sale s
    JOIN store st ON st.store_number = s.store_number
    JOIN city c ON c.city_name = st.city_name AND c.state = st.state
    JOIN product p ON p.pid = s.pid
    LEFT JOIN have_discount d ON d.pid = s.pid AND d.time_stamp = s.time_stamp
)
SELECT year, band::INT AS band, count(DISTINCT store_number)::BIGINT AS stores, sum(revenue)::DECIMAL(38,2) AS revenue,
       sum(revenue)::DOUBLE / count(DISTINCT store_number) AS revenue_per_store
FROM banded WHERE band IS NOT NULL GROUP BY 1, 2
