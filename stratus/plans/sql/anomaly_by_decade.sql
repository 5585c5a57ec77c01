{history}
SELECT t.station, CAST(t.year - t.year % 10 AS INTEGER) AS decade,
       avg(t.value_c - d.daily_mean) AS mean_departure, count(*) AS n_obs,
       avg(CASE WHEN round(t.value_c - d.daily_mean, 9) > 3 THEN 1.0 ELSE 0.0 END) AS above_share
FROM tmax_rows t JOIN daily_base d ON t.station = d.station AND t.month = d.month AND t.day = d.day
GROUP BY t.station, t.year - t.year % 10
