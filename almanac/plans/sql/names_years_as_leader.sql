-- number of years each male name leads
SELECT name, CAST(count(*) AS BIGINT) AS total_year FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY "count" DESC, name ASC) AS rn
    FROM baby_names WHERE gender = 'M' AND "count" IS NOT NULL
) WHERE rn = 1 GROUP BY name
