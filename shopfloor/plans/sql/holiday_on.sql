SELECT time_stamp, holiday_name FROM holiday WHERE time_stamp = DATE '2016-07-04'
