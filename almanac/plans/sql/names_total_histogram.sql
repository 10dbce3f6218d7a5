-- 50 equal-width bins over the totals of the rare keys, empty bins included
WITH t AS (
    SELECT CAST(sum("count") AS DOUBLE) AS v FROM baby_names GROUP BY name, gender HAVING sum("count") < 500
), s AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi, count(*) AS n FROM t
), b AS (
    SELECT least(greatest(CAST(floor((v - lo) / ((hi - lo) / 50.0)) AS INTEGER) + 1, 1), 50) AS bin
    FROM t, s
)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / 50.0) AS lower,
       s.lo + g.bin * ((s.hi - s.lo) / 50.0) AS upper,
       CAST(coalesce((SELECT count(*) FROM b WHERE b.bin = g.bin), 0) AS BIGINT) AS frequency
FROM range(1, 51) AS g(bin), s WHERE s.n > 0
