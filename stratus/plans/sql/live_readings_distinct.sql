{history}
{live}
SELECT station, time_utc, arg_min_null(temperature, payload_id) AS temperature,
       arg_min_null(windspeed, payload_id) AS windspeed, count(*) AS payloads,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM readings GROUP BY station, time_utc
