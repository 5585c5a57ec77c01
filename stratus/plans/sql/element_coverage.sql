{history}
SELECT station, element, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days, CAST(max(date) - min(date) + 1 AS BIGINT) AS span_days,
       count(DISTINCT date) / CAST(max(date) - min(date) + 1 AS DOUBLE) AS coverage
FROM valid GROUP BY station, element
