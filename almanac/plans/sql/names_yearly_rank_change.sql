-- yearly rank of each name within its sex and its move since the year before
WITH t AS (
    SELECT year, gender, name, CAST(sum("count") AS BIGINT) AS total FROM baby_names
    WHERE gender IN ('F', 'M') AND "count" IS NOT NULL GROUP BY year, gender, name
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY year, gender ORDER BY total DESC) AS BIGINT) AS rank_in_year FROM t)
SELECT a.year, a.gender, a.name, a.total, a.rank_in_year, b.rank_in_year AS previous_rank,
       b.rank_in_year - a.rank_in_year AS rank_change
FROM r a LEFT JOIN r b ON b.year = a.year - 1 AND b.gender = a.gender AND b.name = a.name
