-- cleaned names: valid gender and count, trimmed name, smallest id per name, gender and year
WITH ok AS (
    SELECT id, trim(name) AS name, upper(trim(gender)) AS gender, year, "count" FROM baby_names
    WHERE "count" IS NOT NULL AND upper(trim(gender)) IN ('F', 'M')
)
SELECT name, gender, year, "count", id AS source_id FROM ok
QUALIFY row_number() OVER (PARTITION BY name, gender, year ORDER BY id) = 1
