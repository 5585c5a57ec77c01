{history}
{live}
SELECT station, time_utc, arg_min_null(date, payload_id) AS date, arg_min_null(value_c, payload_id) AS value_c,
       arg_min_null(daily_flag, payload_id) AS daily_flag, arg_min_null(monthly_flag, payload_id) AS monthly_flag,
       count(*) AS payloads
FROM scored WHERE daily_flag IN ('Above', 'Below') GROUP BY station, time_utc
