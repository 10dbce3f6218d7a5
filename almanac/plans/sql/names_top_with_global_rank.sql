-- the 15 most given female keys with tier and rank among keys of both genders
WITH t AS (SELECT name, gender, CAST(sum("count") AS BIGINT) AS total_count FROM baby_names GROUP BY name, gender),
s AS (SELECT avg(total_count) AS a, CAST(min(total_count) AS DOUBLE) AS lo, CAST(max(total_count) AS DOUBLE) AS hi FROM t),
tiered AS (
    SELECT name, gender, total_count,
           CASE WHEN total_count > (a + hi) / 2 THEN 'Classic' WHEN total_count > a THEN 'Semi-classic'
                WHEN total_count > (a + lo) / 2 THEN 'Semi-trendy' ELSE 'Trendy' END AS popularity_type,
           CAST(rank() OVER (ORDER BY total_count DESC NULLS LAST) AS BIGINT) AS rank_name
    FROM t, s
)
SELECT name, gender, total_count, popularity_type, rank_name FROM tiered WHERE gender = 'F'
ORDER BY total_count DESC NULLS LAST, name ASC LIMIT 15
