{history}
{live}
SELECT station, date, time_utc, value_c, daily_flag FROM (
    SELECT *, row_number() OVER (PARTITION BY station
        ORDER BY time_utc DESC, value_c DESC, daily_flag ASC NULLS LAST) AS rn
    FROM combined WHERE source = 'api'
) WHERE rn = 1
