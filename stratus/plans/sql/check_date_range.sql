{history}
WITH per_station AS (
    SELECT station,
           count(*) FILTER (WHERE date < DATE '1951-01-01' OR date > DATE '2023-12-31') AS out_of_range,
           CAST(max(date) - min(date) + 1 AS BIGINT) - count(DISTINCT date) AS missing
    FROM valid GROUP BY station
)
SELECT station, 'dates_out_of_range' AS "check", out_of_range AS observed, out_of_range = 0 AS passed FROM per_station
UNION ALL
SELECT station, 'missing_days', missing, missing = 0 FROM per_station
