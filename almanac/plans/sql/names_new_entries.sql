-- keys first seen in each year
SELECT year, CAST(count(*) AS BIGINT) AS new_keys FROM (SELECT name, gender, min(year) AS year FROM baby_names GROUP BY name, gender) GROUP BY year
