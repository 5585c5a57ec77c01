{history}
SELECT station, month, monthly_mean, n_obs FROM monthly_base
