WITH members AS (
    SELECT DISTINCT a.pid FROM assign_to a JOIN category c ON c.category_name = a.category_name
    WHERE a.category_name = 'Couches and Sofas'
),
calendar_discount AS (
    SELECT pid, time_stamp, dis_price FROM have_discount WHERE time_stamp IN (SELECT time_stamp FROM sale_date)
),
matched AS (
    SELECT s.pid, s.quantity, d.dis_price, coalesce(d.dis_price > 0, false) AS discounted
    FROM sale s
    JOIN product p ON p.pid = s.pid
    LEFT JOIN calendar_discount d ON d.pid = s.pid AND d.time_stamp = s.time_stamp
    WHERE s.pid IN (SELECT pid FROM members)
),
per_product AS (
    SELECT pid,
           sum(quantity) AS total_units,
           sum(CASE WHEN discounted THEN quantity ELSE 0 END) AS discount_units,
           sum(CASE WHEN discounted THEN dis_price * quantity ELSE 0 END) AS discount_revenue
    FROM matched GROUP BY pid
),
report AS (
    SELECT r.pid, p.product_name, p.retail_price,
           r.total_units::BIGINT AS total_sale_number,
           r.discount_units::BIGINT AS discount_sale_number,
           (r.total_units - r.discount_units)::BIGINT AS retail_sale_number,
           ((r.total_units - r.discount_units) * p.retail_price + r.discount_revenue)::DECIMAL(38,2) AS actual_revenue,
           ((0.75 * r.discount_units + (r.total_units - r.discount_units)) * p.retail_price)::DECIMAL(38,4) AS predicted_revenue
    FROM per_product r JOIN product p ON p.pid = r.pid
)
SELECT *, CASE WHEN abs(actual_revenue - predicted_revenue) > 5000
               THEN (actual_revenue - predicted_revenue)::DECIMAL(38,4) END AS difference
FROM report
ORDER BY actual_revenue - predicted_revenue DESC, pid
