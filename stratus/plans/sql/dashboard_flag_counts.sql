{history}
{live}
SELECT station, daily_flag, count(*) AS rows FROM combined
WHERE year = 2000 AND daily_flag IS NOT NULL GROUP BY station, daily_flag
