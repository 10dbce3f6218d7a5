-- keys present in every year of the table, with the late-to-early ratio of their births
WITH k AS (
    SELECT name, gender, sum("count") AS total_count,
           coalesce(sum(CASE WHEN year BETWEEN 1880 AND 1900 THEN "count" END), 0) AS early_sum,
           coalesce(sum(CASE WHEN year BETWEEN 1994 AND 2014 THEN "count" END), 0) AS late_sum,
           count(DISTINCT year) AS years
    FROM baby_names WHERE gender IS NOT NULL GROUP BY name, gender
), r AS (
    SELECT name, gender, CAST(total_count AS BIGINT) AS total_count,
           CASE WHEN early_sum <> 0
                THEN (CAST(late_sum AS DOUBLE) / 20.0::DOUBLE) / (CAST(early_sum AS DOUBLE) / 20.0::DOUBLE) END AS trend_ratio
    FROM k WHERE years = (SELECT count(DISTINCT year) FROM baby_names)
)
SELECT name, gender, total_count, trend_ratio,
       CASE WHEN trend_ratio > 1.1 THEN '📈 Increasing' WHEN trend_ratio < 0.9 THEN '📉 Decreasing' ELSE '➖ Stable' END AS trend_status
FROM r
