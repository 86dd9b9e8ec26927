SELECT *, CASE WHEN units >= 0 THEN ln(units + 1) END AS units_log FROM daily_units
