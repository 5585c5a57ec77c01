{history}
SELECT t.station, t.date, t.value_c, d.daily_mean, m.monthly_mean,
       CASE WHEN round(t.value_c - d.daily_mean, 9) > 3 THEN 'Above'
            WHEN round(t.value_c - d.daily_mean, 9) < -3 THEN 'Below' ELSE 'Average' END AS daily_flag,
       CASE WHEN round(t.value_c - m.monthly_mean, 9) > 3 THEN 'Above'
            WHEN round(t.value_c - m.monthly_mean, 9) < -3 THEN 'Below' ELSE 'Average' END AS monthly_flag
FROM tmax_rows t
JOIN daily_base d ON t.station = d.station AND t.month = d.month AND t.day = d.day
JOIN monthly_base m ON t.station = m.station AND t.month = m.month
