{history}
SELECT station, date, element, min(value_c) AS value_c, count(*) AS n_copies,
       count(DISTINCT value_c) AS n_values
FROM valid GROUP BY station, date, element
