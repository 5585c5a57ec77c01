{history}
{live}
SELECT DISTINCT year FROM combined WHERE year IS NOT NULL
