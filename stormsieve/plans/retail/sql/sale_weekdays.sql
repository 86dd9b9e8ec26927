SELECT *, isodow(cal_date)::INT AS weekday_number FROM daily_units
