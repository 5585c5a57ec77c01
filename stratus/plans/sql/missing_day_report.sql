{history}
SELECT station, year, month,
       CAST(day(last_day(make_date(year, month, 1))) AS INTEGER) AS days_in_month,
       count(DISTINCT date) FILTER (WHERE element = 'TMAX') AS tmax_days,
       day(last_day(make_date(year, month, 1))) - count(DISTINCT date) FILTER (WHERE element = 'TMAX') AS missing_tmax
FROM valid GROUP BY station, year, month
