-- per year and sex: distinct names, births and the share of the ten most given names
WITH t AS (
    SELECT year, gender, name, sum("count") AS total FROM baby_names
    WHERE gender IN ('F', 'M') AND "count" IS NOT NULL GROUP BY year, gender, name
), r AS (SELECT *, row_number() OVER (PARTITION BY year, gender ORDER BY total DESC, name) AS rn FROM t)
SELECT year, gender, CAST(count(*) AS BIGINT) AS distinct_names, CAST(sum(total) AS BIGINT) AS births,
       100.0 * CAST(sum(CASE WHEN rn <= 10 THEN total END) AS DOUBLE) / CAST(sum(total) AS DOUBLE) AS top10_share
FROM r GROUP BY year, gender
