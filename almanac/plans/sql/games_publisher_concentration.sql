-- per year: squared publisher shares times 10000, and the share of the four largest publishers
WITH p AS (
    SELECT year, publisher, CAST(sum(total_shipped::DECIMAL(28,10)) AS DOUBLE) AS u FROM game_sales
    WHERE year IS NOT NULL AND publisher IS NOT NULL GROUP BY ALL
)
SELECT year, count(*)::BIGINT AS publishers, sum(u) AS units,
       sum(u * u) * 10000 / nullif(sum(u) * sum(u), 0) AS concentration,
       list_sum(list_reverse_sort(list(u))[1:4]) * 100 / nullif(sum(u), 0) AS top4_share_pct
FROM p GROUP BY year
