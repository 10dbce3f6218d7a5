SELECT market, platform, publisher, grouping(market) = 1 AS all_markets, grouping(platform) = 1 AS all_platforms,
       grouping(publisher) = 1 AS all_publishers, count(*) AS sales_rows, sum(coalesce(units, 0)::DECIMAL(18, 2))::DOUBLE AS units
FROM market_sales GROUP BY CUBE (market, platform, publisher) HAVING count(*) > 0
