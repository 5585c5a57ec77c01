{history}
SELECT station, month, day,
       max(value_c) FILTER (WHERE element = 'TMAX') AS record_high,
       CAST(arg_min(year, (-value_c, year)) FILTER (WHERE element = 'TMAX') AS INTEGER) AS record_high_year,
       min(value_c) FILTER (WHERE element = 'TMIN') AS record_low,
       CAST(arg_min(year, (value_c, year)) FILTER (WHERE element = 'TMIN') AS INTEGER) AS record_low_year
FROM valid WHERE element IN ('TMAX', 'TMIN') GROUP BY station, month, day
