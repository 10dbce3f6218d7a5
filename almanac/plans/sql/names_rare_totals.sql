-- name and gender keys whose all-time births stay under 500
SELECT name, gender, CAST(sum("count") AS BIGINT) AS total_count
FROM baby_names GROUP BY name, gender HAVING sum("count") < 500
