WITH born AS (
    SELECT region, gender, year, name, arg_min("count", id) AS births
    FROM region_names WHERE "count" IS NOT NULL GROUP BY ALL
)
SELECT region, gender, year, name, births,
    births * 100.0 / sum(births) OVER (PARTITION BY region, gender, year) AS share_pct,
    sum(births) OVER (PARTITION BY gender, year, name) * 100.0 / sum(births) OVER (PARTITION BY gender, year) AS overall_share_pct,
    rank() OVER (PARTITION BY region, gender, year ORDER BY births DESC) AS rank_in_region
FROM born
