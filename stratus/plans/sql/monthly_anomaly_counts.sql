{history}
SELECT station, year, month, daily_flag, count(DISTINCT date) AS days
FROM flagged
WHERE element = 'TMAX' AND daily_flag IS NOT NULL
GROUP BY station, year, month, daily_flag
