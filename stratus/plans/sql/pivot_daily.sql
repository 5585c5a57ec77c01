{history}
SELECT station, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day,
       avg(CASE WHEN element = 'TMAX' THEN value_c END) AS TMAX,
       avg(CASE WHEN element = 'TMIN' THEN value_c END) AS TMIN,
       avg(CASE WHEN element = 'PRCP' THEN value_c END) AS PRCP
FROM valid WHERE element IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY station, date
