payload_once AS (
    SELECT DISTINCT payload_id, station, received_at,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM live_payloads
),
payload_json AS (
    SELECT payload_id, station, received_at,
           coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.current_weather') = 'OBJECT'
                THEN json_extract(doc, '$.current_weather') END AS cw
    FROM payload_once
),
payload_fields AS (
    SELECT payload_id, station, received_at, is_object, cw,
           CASE WHEN json_type(cw, '$.time') NOT IN ('NULL') THEN json_extract_string(cw, '$.time') END AS time_text,
           CASE WHEN json_type(cw, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN CAST(json_extract_string(cw, '$.temperature') AS DOUBLE) END AS temperature,
           CASE WHEN json_type(cw, '$.windspeed') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN CAST(json_extract_string(cw, '$.windspeed') AS DOUBLE) END AS windspeed
    FROM payload_json
),
payload_checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?')
                THEN TRY_CAST(replace(time_text, 'T', ' ') AS TIMESTAMP) END AS time_utc
    FROM payload_fields
),
readings AS (
    SELECT payload_id, station, received_at, time_utc, temperature, windspeed,
           timezone('America/New_York', timezone('UTC', time_utc)) AS local_time
    FROM payload_checked
    WHERE time_utc IS NOT NULL AND temperature IS NOT NULL
),
scored AS (
    SELECT r.payload_id, r.station, r.time_utc, r.local_time AS date,
           CAST(year(r.local_time) AS INTEGER) AS year, CAST(month(r.local_time) AS INTEGER) AS month,
           CAST(day(r.local_time) AS INTEGER) AS day,
           r.temperature AS value_c, r.temperature AS TMAX, r.windspeed,
           'TMAX' AS element, 'api' AS source,
           CASE WHEN d.daily_mean IS NULL THEN NULL
                WHEN round(r.temperature - d.daily_mean, 9) > 3 THEN 'Above'
                WHEN round(r.temperature - d.daily_mean, 9) < -3 THEN 'Below'
                ELSE 'Average' END AS daily_flag,
           CASE WHEN m.monthly_mean IS NULL THEN NULL
                WHEN round(r.temperature - m.monthly_mean, 9) > 3 THEN 'Above'
                WHEN round(r.temperature - m.monthly_mean, 9) < -3 THEN 'Below'
                ELSE 'Average' END AS monthly_flag
    FROM readings r
    LEFT JOIN daily_base d ON r.station = d.station
         AND month(r.local_time) = d.month AND day(r.local_time) = d.day
    LEFT JOIN monthly_base m ON r.station = m.station AND month(r.local_time) = m.month
),
combined AS (
    SELECT v.station, CAST(v.date AS TIMESTAMP) AS date, v.year, v.month, v.day,
           avg(CASE WHEN v.element = 'PRCP' THEN v.value_c END) AS PRCP,
           avg(CASE WHEN v.element = 'TMAX' THEN v.value_c END) AS TMAX,
           avg(CASE WHEN v.element = 'TMIN' THEN v.value_c END) AS TMIN,
           f.daily_flag, f.monthly_flag, max(v.windspeed) AS windspeed,
           CAST(NULL AS DOUBLE) AS value_c, CAST(NULL AS VARCHAR) AS element,
           CAST(NULL AS VARCHAR) AS source, CAST(NULL AS TIMESTAMP) AS time_utc
    FROM valid v LEFT JOIN date_flags f ON v.station = f.station AND v.date = f.date
    WHERE v.element IN ('TMAX', 'TMIN', 'PRCP')
    GROUP BY v.station, v.date, v.year, v.month, v.day, f.daily_flag, f.monthly_flag
    UNION ALL
    SELECT station, date, year, month, day, CAST(NULL AS DOUBLE), TMAX, CAST(NULL AS DOUBLE),
           daily_flag, monthly_flag, windspeed, value_c, element, source, time_utc
    FROM scored
)
