-- per key: year of most births (earliest on ties), its births, first and last year, years
WITH t AS (
    SELECT name, gender, year, sum("count") AS total FROM baby_names WHERE "count" IS NOT NULL GROUP BY name, gender, year
), r AS (SELECT *, row_number() OVER (PARTITION BY name, gender ORDER BY total DESC, year ASC) AS rn FROM t)
SELECT name, gender, CAST(max(CASE WHEN rn = 1 THEN year END) AS INTEGER) AS peak_year,
       CAST(max(CASE WHEN rn = 1 THEN total END) AS BIGINT) AS peak_count,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year, CAST(count(*) AS BIGINT) AS years
FROM r GROUP BY name, gender
