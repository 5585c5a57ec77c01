long_files AS (
    SELECT source_path, count(year) AS n_year, count(month) AS n_month
    FROM obs_long GROUP BY source_path
),
long_rec AS (
    SELECT o.station,
           CASE WHEN o.year IS NULL AND f.n_year = 0
                     AND regexp_full_match(regexp_extract(o.source_path, '(^|/)year=([^/]*)', 2), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_extract(o.source_path, '(^|/)year=([^/]*)', 2) AS INTEGER)
                ELSE o.year END AS year,
           CASE WHEN o.month IS NULL AND f.n_month = 0
                     AND regexp_full_match(regexp_extract(o.source_path, '(^|/)month=([^/]*)', 2), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_extract(o.source_path, '(^|/)month=([^/]*)', 2) AS INTEGER)
                ELSE o.month END AS month,
           o.day, o.element, o.value, o.value_c, o.source_path
    FROM obs_long o JOIN long_files f ON o.source_path = f.source_path
),
legacy_files AS (
    SELECT source_path, count(year) AS n_year, count(month) AS n_month
    FROM obs_legacy GROUP BY source_path
),
legacy_rec AS (
    SELECT o.station,
           CASE WHEN o.year IS NULL AND f.n_year = 0
                     AND regexp_full_match(regexp_extract(o.source_path, '(^|/)year=([^/]*)', 2), '[+-]?[0-9]+')
                THEN regexp_extract(o.source_path, '(^|/)year=([^/]*)', 2)
                ELSE o.year END AS year,
           CASE WHEN o.month IS NULL AND f.n_month = 0
                     AND regexp_full_match(regexp_extract(o.source_path, '(^|/)month=([^/]*)', 2), '[+-]?[0-9]+')
                THEN regexp_extract(o.source_path, '(^|/)month=([^/]*)', 2)
                ELSE o.month END AS month,
           o.day, o.datatype, o.value, o.source_path
    FROM obs_legacy o JOIN legacy_files f ON o.source_path = f.source_path
),
legacy_num AS (
    SELECT station, datatype, value, source_path,
           TRY_CAST(trim(year) AS DOUBLE) AS y, TRY_CAST(trim(month) AS DOUBLE) AS m,
           TRY_CAST(trim(day) AS DOUBLE) AS d
    FROM legacy_rec
),
legacy_parts AS (
    SELECT station, datatype, value, source_path,
           TRY_CAST(trunc(CASE WHEN isnan(y) OR isinf(y) THEN NULL ELSE y END) AS INTEGER) AS year,
           TRY_CAST(trunc(CASE WHEN isnan(m) OR isinf(m) THEN NULL ELSE m END) AS INTEGER) AS month,
           TRY_CAST(trunc(CASE WHEN isnan(d) OR isinf(d) THEN NULL ELSE d END) AS INTEGER) AS day
    FROM legacy_num
),
wide_files AS (
    SELECT source_path, count(year) AS n_year, count(month) AS n_month
    FROM obs_wide GROUP BY source_path
),
wide_rec AS (
    SELECT o.station,
           CASE WHEN o.year IS NULL AND f.n_year = 0
                     AND regexp_full_match(regexp_extract(o.source_path, '(^|/)year=([^/]*)', 2), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_extract(o.source_path, '(^|/)year=([^/]*)', 2) AS INTEGER)
                ELSE o.year END AS year,
           CASE WHEN o.month IS NULL AND f.n_month = 0
                     AND regexp_full_match(regexp_extract(o.source_path, '(^|/)month=([^/]*)', 2), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_extract(o.source_path, '(^|/)month=([^/]*)', 2) AS INTEGER)
                ELSE o.month END AS month,
           o.day,
           CASE WHEN isnan(o.TMAX) THEN NULL ELSE o.TMAX END AS TMAX,
           CASE WHEN isnan(o.TMIN) THEN NULL ELSE o.TMIN END AS TMIN,
           CASE WHEN isnan(o.PRCP) THEN NULL ELSE o.PRCP END AS PRCP,
           CASE WHEN isnan(o.windspeed) THEN NULL ELSE o.windspeed END AS windspeed,
           o.source_path
    FROM obs_wide o JOIN wide_files f ON o.source_path = f.source_path
),
normalized AS (
    SELECT station, year, month, day, element, value_c, CAST(NULL AS DOUBLE) AS windspeed
    FROM long_rec
    WHERE element IS NOT NULL AND value_c IS NOT NULL AND NOT isnan(value_c)
    UNION ALL
    SELECT station, year, month, day, datatype AS element,
           CASE WHEN datatype IN ('TMAX', 'TMIN', 'TAVG') THEN (value / 10.0 - 32.0) * 5.0 / 9.0
                ELSE value END AS value_c,
           CAST(NULL AS DOUBLE) AS windspeed
    FROM legacy_parts
    WHERE datatype IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    UNION ALL
    SELECT station, year, month, day, 'TMAX', TMAX, windspeed FROM wide_rec WHERE TMAX IS NOT NULL
    UNION ALL
    SELECT station, year, month, day, 'TMIN', TMIN, windspeed FROM wide_rec WHERE TMIN IS NOT NULL
    UNION ALL
    SELECT station, year, month, day, 'PRCP', PRCP, windspeed FROM wide_rec WHERE PRCP IS NOT NULL
),
valid AS (
    SELECT station, date, year, month, day, element, value_c, windspeed
    FROM (
        SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date
        FROM normalized
        WHERE station IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
          AND day IS NOT NULL AND element IS NOT NULL AND value_c IS NOT NULL
          AND year BETWEEN 1 AND 9999
    ) n
    WHERE date IS NOT NULL
),
tmax_rows AS (
    SELECT * FROM valid WHERE element = 'TMAX'
),
daily_base AS (
    SELECT station, month, day, avg(value_c) AS daily_mean, count(*) AS n_obs
    FROM tmax_rows GROUP BY station, month, day
),
monthly_base AS (
    SELECT station, month, avg(value_c) AS monthly_mean, count(*) AS n_obs
    FROM tmax_rows GROUP BY station, month
),
date_ref AS (
    SELECT station, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           CAST(day(date) AS INTEGER) AS day, min(value_c) AS tmax
    FROM tmax_rows GROUP BY station, date
),
date_flags AS (
    SELECT r.station, r.date, r.year, r.month, r.day, r.tmax, d.daily_mean, m.monthly_mean,
           CASE WHEN d.daily_mean IS NULL THEN NULL
                WHEN round(r.tmax - d.daily_mean, 9) > 3 THEN 'Above'
                WHEN round(r.tmax - d.daily_mean, 9) < -3 THEN 'Below'
                ELSE 'Average' END AS daily_flag,
           CASE WHEN m.monthly_mean IS NULL THEN NULL
                WHEN round(r.tmax - m.monthly_mean, 9) > 3 THEN 'Above'
                WHEN round(r.tmax - m.monthly_mean, 9) < -3 THEN 'Below'
                ELSE 'Average' END AS monthly_flag
    FROM date_ref r
    LEFT JOIN daily_base d ON r.station = d.station AND r.month = d.month AND r.day = d.day
    LEFT JOIN monthly_base m ON r.station = m.station AND r.month = m.month
),
flagged AS (
    SELECT v.station, v.date, v.year, v.month, v.day, v.element, v.value_c, v.windspeed,
           f.daily_flag, f.monthly_flag
    FROM valid v LEFT JOIN date_flags f ON v.station = f.station AND v.date = f.date
)
