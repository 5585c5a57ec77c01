{history}
{live}
SELECT * FROM combined WHERE year = 2000
