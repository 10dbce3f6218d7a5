-- Gaussian kernel density of the rare keys' totals on 200 grid points
WITH t AS (
    SELECT CAST(sum("count") AS DOUBLE) AS v FROM baby_names GROUP BY name, gender HAVING sum("count") < 500
), s AS (
    SELECT min(v) AS lo, max(v) AS hi, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h FROM t
), g AS (
    SELECT p, lo + (p - 1) * (hi - lo) / 199.0 AS x, n, h, lo, hi FROM range(1, 201) AS r(p), s
    WHERE n >= 2 AND h > 0
), d AS (
    SELECT p, x, n, lo, hi, sum(exp(-((x - v) / h) * ((x - v) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
    FROM g, t GROUP BY p, x, n, h, lo, hi
)
SELECT CAST(p AS INTEGER) AS point, x, density, density * n * (hi - lo) / 50.0 AS scaled_count FROM d
