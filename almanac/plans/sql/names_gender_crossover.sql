-- names given to both sexes with each total and the female share
WITH t AS (
    SELECT name, sum(CASE WHEN gender = 'F' THEN "count" END) AS f, sum(CASE WHEN gender = 'M' THEN "count" END) AS m
    FROM baby_names WHERE gender IN ('F', 'M') AND "count" IS NOT NULL GROUP BY name
)
SELECT name, CAST(f AS BIGINT) AS f_total, CAST(m AS BIGINT) AS m_total, CAST(f AS DOUBLE) / CAST(f + m AS DOUBLE) AS female_share
FROM t WHERE f > 0 AND m > 0
