-- least-squares slope and intercept of yearly births on year per key
WITH t AS (
    SELECT name, gender, CAST(year AS DOUBLE) AS x, CAST(sum("count") AS DOUBLE) AS y FROM baby_names
    WHERE "count" IS NOT NULL GROUP BY name, gender, year
)
SELECT name, gender, CAST(count(*) AS BIGINT) AS years, avg(y) AS mean_count, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept
FROM t GROUP BY name, gender HAVING count(*) >= 2
