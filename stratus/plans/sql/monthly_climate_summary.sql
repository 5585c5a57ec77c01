{history}
WITH p AS (
    SELECT station, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           avg(value_c) FILTER (WHERE element = 'TMAX') AS TMAX,
           avg(value_c) FILTER (WHERE element = 'TMIN') AS TMIN,
           avg(value_c) FILTER (WHERE element = 'PRCP') AS PRCP
    FROM valid WHERE element IN ('TMAX', 'TMIN', 'PRCP') GROUP BY station, date
)
SELECT station, year, month, avg(TMAX) AS mean_tmax, avg(TMIN) AS mean_tmin, sum(PRCP) AS total_prcp,
       count(TMAX) AS tmax_days, count(TMIN) AS tmin_days, count(PRCP) AS prcp_days
FROM p GROUP BY station, year, month
