{history}
SELECT station, date, year, month, day, element, value_c, windspeed, daily_flag, monthly_flag
FROM flagged
