WITH members AS (
    SELECT DISTINCT pid, category_name FROM assign_to WHERE category_name IN (SELECT category_name FROM category)
),
campaign_day AS (SELECT DISTINCT time_stamp FROM have_camp WHERE time_stamp IN (SELECT time_stamp FROM sale_date)),
counted AS (
    SELECT s.pid, s.quantity, s.time_stamp IN (SELECT time_stamp FROM campaign_day) AS on_campaign
    FROM sale s JOIN have_discount d ON d.pid = s.pid AND d.time_stamp = s.time_stamp
    WHERE s.pid IN (SELECT pid FROM product)
),
per_category AS (
    SELECT m.category_name,
           coalesce(sum(c.quantity) FILTER (WHERE c.on_campaign), 0) AS during,
           coalesce(sum(c.quantity) FILTER (WHERE NOT c.on_campaign), 0) AS outside
    FROM counted c JOIN members m ON m.pid = c.pid GROUP BY 1
)
SELECT category_name, during::BIGINT AS sold_during_campaign, outside::BIGINT AS sold_outside_campaign,
       (during - outside)::BIGINT AS difference
FROM per_category
