SELECT time_stamp, holiday_name FROM holiday
