-- five most given names per sex and decade
WITH t AS (
    SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, gender, name, CAST(sum("count") AS BIGINT) AS total
    FROM baby_names WHERE gender IN ('F', 'M') AND "count" IS NOT NULL GROUP BY 1, 2, 3
)
SELECT decade, gender, CAST(position AS INTEGER) AS position, name, total FROM (
    SELECT *, row_number() OVER (PARTITION BY decade, gender ORDER BY total DESC, name ASC) AS position FROM t
) WHERE position <= 5
