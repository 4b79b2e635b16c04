SELECT store_number, pid, time_stamp, quantity FROM sale
WHERE store_number IS NOT NULL AND pid IS NOT NULL AND time_stamp IS NOT NULL AND quantity IS NOT NULL
