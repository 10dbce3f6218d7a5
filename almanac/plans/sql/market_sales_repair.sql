WITH g AS (
  SELECT name, platform, publisher, year, sum(total_shipped::DECIMAL(18, 2)) AS total
  FROM (SELECT DISTINCT * FROM game_sales) GROUP BY ALL),
m AS (
  SELECT *, coalesce(sum(units::DECIMAL(18, 2)) OVER w, 0) AS known, count(*) FILTER (units IS NULL) OVER w AS missing
  FROM market_sales WINDOW w AS (PARTITION BY name, platform, publisher, year)),
j AS (
  SELECT m.*, total, coalesce(missing = 1 AND total > known, FALSE) AS fillable
  FROM m LEFT JOIN g ON (m.name, m.platform) = (g.name, g.platform) AND m.publisher IS NOT DISTINCT FROM g.publisher AND m.year IS NOT DISTINCT FROM g.year)
SELECT id, market, CASE WHEN units IS NULL AND fillable THEN (total - known)::DOUBLE ELSE units END AS units,
       units IS NULL AND fillable AS filled, CASE WHEN total IS NOT NULL THEN fillable OR total = known END AS adds_up
FROM j
