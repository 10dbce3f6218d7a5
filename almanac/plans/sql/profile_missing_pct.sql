-- share of missing values, distinct values and extremes of every column of game_sales
WITH n AS (SELECT count(*) AS rows FROM game_sales)
SELECT 'rank' AS column_name, round_even(100.0 * (count(*) - count("rank")) / any_value(n.rows), 2) AS missing_pct, CAST(count(DISTINCT "rank") AS BIGINT) AS distinct_values, CAST(min("rank") AS VARCHAR) AS min_value, CAST(max("rank") AS VARCHAR) AS max_value FROM game_sales, n
UNION ALL SELECT 'name', round_even(100.0 * (count(*) - count(name)) / any_value(n.rows), 2), count(DISTINCT name), min(name), max(name) FROM game_sales, n
UNION ALL SELECT 'platform', round_even(100.0 * (count(*) - count(platform)) / any_value(n.rows), 2), count(DISTINCT platform), min(platform), max(platform) FROM game_sales, n
UNION ALL SELECT 'publisher', round_even(100.0 * (count(*) - count(publisher)) / any_value(n.rows), 2), count(DISTINCT publisher), min(publisher), max(publisher) FROM game_sales, n
UNION ALL SELECT 'developer', round_even(100.0 * (count(*) - count(developer)) / any_value(n.rows), 2), count(DISTINCT developer), min(developer), max(developer) FROM game_sales, n
UNION ALL SELECT 'critic_score', round_even(100.0 * (count(*) - count(critic_score)) / any_value(n.rows), 2), count(DISTINCT critic_score), CAST(min(critic_score) AS VARCHAR), CAST(max(critic_score) AS VARCHAR) FROM game_sales, n
UNION ALL SELECT 'user_score', round_even(100.0 * (count(*) - count(user_score)) / any_value(n.rows), 2), count(DISTINCT user_score), CAST(min(user_score) AS VARCHAR), CAST(max(user_score) AS VARCHAR) FROM game_sales, n
UNION ALL SELECT 'total_shipped', round_even(100.0 * (count(*) - count(total_shipped)) / any_value(n.rows), 2), count(DISTINCT total_shipped), CAST(min(total_shipped) AS VARCHAR), CAST(max(total_shipped) AS VARCHAR) FROM game_sales, n
UNION ALL SELECT 'year', round_even(100.0 * (count(*) - count(year)) / any_value(n.rows), 2), count(DISTINCT year), CAST(min(year) AS VARCHAR), CAST(max(year) AS VARCHAR) FROM game_sales, n
