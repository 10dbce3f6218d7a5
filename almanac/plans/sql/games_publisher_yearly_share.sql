-- each publisher's share of the year's units and its rank in the year
WITH t AS (
    SELECT year, publisher, sum(total_shipped::DECIMAL(28,10)) AS units FROM game_sales
    WHERE year IS NOT NULL AND publisher IS NOT NULL GROUP BY year, publisher
)
SELECT year, publisher, CAST(units AS DOUBLE) AS units, CAST(units AS DOUBLE) * 100.0 / CAST(sum(units) OVER (PARTITION BY year) AS DOUBLE) AS share_pct,
       CAST(rank() OVER (PARTITION BY year ORDER BY units DESC) AS BIGINT) AS rank_in_year
FROM t
