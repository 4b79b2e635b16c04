WITH totals AS (SELECT count(*) AS all_rows, sum(quantity) AS all_units FROM sale)
SELECT s.pid, count(*)::BIGINT AS sale_rows, count(*) / any_value(t.all_rows)::DOUBLE AS row_share,
       sum(s.quantity)::BIGINT AS units,
       CASE WHEN any_value(t.all_units) <> 0 THEN sum(s.quantity) / any_value(t.all_units) END::DOUBLE AS unit_share
FROM sale s, totals t
GROUP BY s.pid
