{history}
SELECT station, date, element, count(*) AS copies, count(DISTINCT value_c) AS distinct_values,
       min(value_c) AS min_value, max(value_c) AS max_value, count(DISTINCT value_c) > 1 AS conflicting
FROM valid GROUP BY station, date, element HAVING count(*) > 1
