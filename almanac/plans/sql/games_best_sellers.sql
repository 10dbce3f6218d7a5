-- ten titles with the most units over all releases
SELECT name, min(year) AS first_year, CAST(count(*) AS BIGINT) AS nbr_platforms, CAST(sum(total_shipped::DECIMAL(28,10)) AS DOUBLE) AS sum_total_shipped,
       min(critic_score) AS min_critic_score, max(critic_score) AS max_critic_score
FROM game_sales GROUP BY name ORDER BY sum(total_shipped::DECIMAL(28,10)) DESC, name ASC LIMIT 10
