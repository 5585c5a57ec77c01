{history}
SELECT station, month, day, daily_mean, n_obs FROM daily_base
