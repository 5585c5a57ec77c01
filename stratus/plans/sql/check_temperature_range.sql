{history}
WITH tm AS (
    SELECT station, date, avg(value_c) FILTER (WHERE element = 'TMAX') AS tmax,
           avg(value_c) FILTER (WHERE element = 'TMIN') AS tmin
    FROM valid GROUP BY station, date
)
SELECT 'temperature_out_of_range' AS "check",
       (SELECT count(*) FROM valid WHERE element IN ('TMAX', 'TMIN', 'TAVG') AND (value_c < -90 OR value_c > 60)) AS observed,
       (SELECT count(*) FROM valid WHERE element IN ('TMAX', 'TMIN', 'TAVG') AND (value_c < -90 OR value_c > 60)) = 0 AS passed
UNION ALL
SELECT 'tmin_above_tmax', (SELECT count(*) FROM tm WHERE tmin > tmax), (SELECT count(*) FROM tm WHERE tmin > tmax) = 0
