{history}
SELECT station, year, count(*) FILTER (WHERE daily_flag = 'Above') AS above_days,
       count(*) FILTER (WHERE daily_flag = 'Average') AS average_days,
       count(*) FILTER (WHERE daily_flag = 'Below') AS below_days,
       count(*) AS flagged_days,
       count(*) FILTER (WHERE daily_flag = 'Above') / count(*) AS share_above
FROM date_flags WHERE daily_flag IS NOT NULL GROUP BY station, year
