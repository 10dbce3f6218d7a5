-- per platform: first and last year, releases, units and busiest year
WITH py AS (
    SELECT platform, year, count(*) AS n, row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, year ASC) AS rn
    FROM game_sales WHERE year IS NOT NULL GROUP BY platform, year
)
SELECT g.platform, min(g.year) AS first_year, max(g.year) AS last_year, CAST(count(*) AS BIGINT) AS releases,
       sum(total_shipped) AS units, any_value(py.year) AS peak_year, CAST(any_value(py.n) AS BIGINT) AS peak_releases
FROM game_sales g LEFT JOIN py ON py.platform = g.platform AND py.rn = 1 GROUP BY g.platform
