-- the single most given male name of each year, smallest name on ties
SELECT name, gender, "count", year FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY "count" DESC, name ASC) AS rn
    FROM baby_names WHERE gender = 'M' AND "count" IS NOT NULL
) WHERE rn = 1
