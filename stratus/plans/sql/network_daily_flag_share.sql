{history}
SELECT date, count(DISTINCT station) AS stations,
       count(DISTINCT station) FILTER (WHERE daily_flag = 'Above') AS above,
       count(DISTINCT station) FILTER (WHERE daily_flag = 'Below') AS below,
       count(DISTINCT station) FILTER (WHERE daily_flag = 'Above') / count(DISTINCT station) AS share_above,
       count(DISTINCT station) FILTER (WHERE daily_flag = 'Below') / count(DISTINCT station) AS share_below
FROM flagged WHERE daily_flag IS NOT NULL GROUP BY date
