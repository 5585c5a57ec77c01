{history}
WITH daily AS (
    SELECT station, date, CAST(year(date) AS INTEGER) AS year,
           round(avg(value_c) FILTER (element = 'TMAX'), 9) AS tmax0,
           round(avg(value_c) FILTER (element = 'TMIN'), 9) AS tmin0,
           round(avg(value_c) FILTER (element = 'PRCP'), 9) AS prcp
    FROM valid WHERE element IN ('TMAX', 'TMIN', 'PRCP') GROUP BY station, date
),
cleaned AS (
    SELECT *, CASE WHEN tmax0 BETWEEN -90 AND 60 THEN tmax0 END AS tmax,
           CASE WHEN tmin0 BETWEEN -90 AND 60 THEN tmin0 END AS tmin
    FROM daily
),
temperatures AS (
    SELECT station, year,
           CASE WHEN count(tmin) > 0 THEN count(*) FILTER (tmin < 0) END AS frost_days,
           CASE WHEN count(tmax) > 0 THEN count(*) FILTER (tmax < 0) END AS ice_days,
           CASE WHEN count(tmax) > 0 THEN count(*) FILTER (tmax > 25) END AS summer_days,
           CASE WHEN count(tmin) > 0 THEN count(*) FILTER (tmin > 20) END AS tropical_nights,
           max(tmax) AS highest_tmax, min(tmin) AS lowest_tmin, max(prcp) / 10 AS wettest_day_mm,
           count(tmax) AS tmax_days, count(tmin) AS tmin_days, count(prcp) AS prcp_days
    FROM cleaned GROUP BY station, year
),
-- Five dates are consecutive if the fourth one before is four days back.
five AS (
    SELECT station, year, date, lag(date, 4) OVER w AS first,
           prcp + lag(prcp, 1) OVER w + lag(prcp, 2) OVER w + lag(prcp, 3) OVER w + lag(prcp, 4) OVER w AS total
    FROM cleaned WHERE prcp IS NOT NULL WINDOW w AS (PARTITION BY station, year ORDER BY date)
),
-- A spell starts where the date before is missing or of the other kind.
marked AS (
    SELECT station, year, date, prcp >= 10 AS wet,
           CASE WHEN lag(date) OVER w = date - 1 AND (lag(prcp) OVER w >= 10) = (prcp >= 10) THEN 0 ELSE 1 END AS starts
    FROM cleaned WHERE prcp IS NOT NULL WINDOW w AS (PARTITION BY station, year ORDER BY date)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY station, year ORDER BY date) AS spell FROM marked
),
spells AS (
    SELECT station, year, wet, count(*) AS days FROM numbered GROUP BY station, year, wet, spell
)
SELECT t.station, t.year, frost_days, ice_days, summer_days, tropical_nights, highest_tmax, lowest_tmin,
       wettest_day_mm,
       (SELECT max(total) / 10 FROM five f WHERE f.station = t.station AND f.year = t.year AND first = date - 4) AS wettest_5days_mm,
       CASE WHEN prcp_days > 0 THEN coalesce((SELECT max(days) FROM spells s WHERE s.station = t.station AND s.year = t.year AND NOT wet), 0) END AS dry_spell,
       CASE WHEN prcp_days > 0 THEN coalesce((SELECT max(days) FROM spells s WHERE s.station = t.station AND s.year = t.year AND wet), 0) END AS wet_spell,
       tmax_days, tmin_days, prcp_days
FROM temperatures t
