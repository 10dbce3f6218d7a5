WITH leader AS (
    SELECT gender, year, arg_min(name, (-"count", name)) AS name
    FROM baby_names WHERE gender IN ('F', 'M') AND "count" IS NOT NULL GROUP BY gender, year
), follows AS (
    SELECT l.*, NOT EXISTS (SELECT 1 FROM leader p WHERE p.gender = l.gender AND p.name = l.name AND p.year = l.year - 1) AS starts
    FROM leader l
), run AS (
    SELECT gender, name, max(CASE WHEN starts THEN year END) OVER (PARTITION BY gender, name ORDER BY year) AS first_year, year
    FROM follows
), runs AS (SELECT gender, name, first_year, count(*) AS n, max(year) AS last_year FROM run GROUP BY ALL)
SELECT gender, name, max(n) AS longest_run, arg_min(first_year, (-n, first_year)) AS first_year, arg_min(last_year, (-n, first_year)) AS last_year
FROM runs GROUP BY gender, name
