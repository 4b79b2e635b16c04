SELECT store_number, pid, time_stamp, quantity,
       store_number NOT IN (SELECT store_number FROM store) AS missing_store,
       pid NOT IN (SELECT pid FROM product) AS missing_product
FROM sale
WHERE store_number NOT IN (SELECT store_number FROM store) OR pid NOT IN (SELECT pid FROM product)
