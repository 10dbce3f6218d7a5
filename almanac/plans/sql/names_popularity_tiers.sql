-- every key in one of four tiers cut at midpoints of the mean and the extremes of key totals
WITH t AS (SELECT name, gender, CAST(sum("count") AS BIGINT) AS total_count FROM baby_names GROUP BY name, gender),
s AS (SELECT avg(total_count) AS a, CAST(min(total_count) AS DOUBLE) AS lo, CAST(max(total_count) AS DOUBLE) AS hi FROM t)
SELECT name, gender, total_count,
       CASE WHEN total_count > (a + hi) / 2 THEN 'Classic' WHEN total_count > a THEN 'Semi-classic'
            WHEN total_count > (a + lo) / 2 THEN 'Semi-trendy' ELSE 'Trendy' END AS popularity_type
FROM t, s
