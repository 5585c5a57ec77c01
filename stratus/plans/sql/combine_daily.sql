{history}
{live}
SELECT * FROM combined
