{history}
SELECT 'row_count' AS "check", count(*) AS observed, count(*) >= 1 AS passed FROM flagged
