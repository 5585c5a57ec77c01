{history}
{live}
SELECT * FROM scored
