WITH sold AS (
    SELECT market, publisher, sum(units::DECIMAL(18, 4)) AS u
    FROM market_sales WHERE publisher IS NOT NULL AND units IS NOT NULL GROUP BY ALL
)
SELECT market, publisher, u::DOUBLE AS units,
    u::DOUBLE * 100 / nullif(sum(u) OVER (PARTITION BY market), 0)::DOUBLE AS share_pct,
    (sum(u) OVER (PARTITION BY publisher))::DOUBLE * 100 / nullif(sum(u) OVER (), 0)::DOUBLE AS overall_share_pct,
    rank() OVER (PARTITION BY market ORDER BY u DESC) AS rank_in_market
FROM sold
