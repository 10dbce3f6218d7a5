-- titles on two or more platforms
SELECT name, CAST(count(DISTINCT platform) AS BIGINT) AS platforms, CAST(count(*) AS BIGINT) AS releases,
       sum(total_shipped) AS units, min(year) AS first_year, max(year) AS last_year
FROM game_sales GROUP BY name HAVING count(DISTINCT platform) >= 2
