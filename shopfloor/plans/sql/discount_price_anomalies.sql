SELECT d.pid, d.time_stamp, d.dis_price, p.retail_price,
       CASE WHEN d.dis_price IS NULL THEN 'null_price' WHEN d.dis_price <= 0 THEN 'not_positive'
            WHEN d.dis_price > p.retail_price THEN 'above_retail' END AS issue
FROM have_discount d JOIN product p ON p.pid = d.pid
WHERE d.dis_price IS NULL OR d.dis_price <= 0 OR d.dis_price > p.retail_price
