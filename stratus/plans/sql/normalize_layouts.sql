{history}
SELECT station, year, month, day, element, value_c, windspeed FROM normalized
