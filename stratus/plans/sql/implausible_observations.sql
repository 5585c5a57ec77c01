{history}
WITH tm AS (
    SELECT station, date, avg(value_c) FILTER (WHERE element = 'TMAX') AS tmax,
           avg(value_c) FILTER (WHERE element = 'TMIN') AS tmin
    FROM valid GROUP BY station, date
)
SELECT v.station, v.date, v.element, v.value_c,
       CASE WHEN v.element IN ('TMAX', 'TMIN', 'TAVG') AND (v.value_c < -90 OR v.value_c > 60) THEN 'out_of_range'
            ELSE 'tmin_above_tmax' END AS reason
FROM valid v LEFT JOIN tm ON v.station = tm.station AND v.date = tm.date
WHERE (v.element IN ('TMAX', 'TMIN', 'TAVG') AND (v.value_c < -90 OR v.value_c > 60))
   OR (v.element IN ('TMAX', 'TMIN') AND tm.tmin > tm.tmax)
