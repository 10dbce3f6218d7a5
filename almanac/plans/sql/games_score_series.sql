-- long-format yearly releases and mean scores
WITH s AS (
    SELECT year, CAST(count(*) AS DOUBLE) AS nbr_games_released,
           CASE WHEN count(critic_score) > 0 THEN sign(sum(CAST(round(critic_score * 10) AS BIGINT))) * ((20 * abs(sum(CAST(round(critic_score * 10) AS BIGINT))) + count(critic_score)) // (2 * count(critic_score))) / 100.0 END AS avg_critic_score,
           CASE WHEN count(user_score) > 0 THEN sign(sum(CAST(round(user_score * 10) AS BIGINT))) * ((20 * abs(sum(CAST(round(user_score * 10) AS BIGINT))) + count(user_score)) // (2 * count(user_score))) / 100.0 END AS avg_user_score
    FROM game_sales GROUP BY year
)
SELECT year, 'nbr_games_released' AS series, nbr_games_released AS value FROM s
UNION ALL SELECT year, 'avg_critic_score', avg_critic_score FROM s
UNION ALL SELECT year, 'avg_user_score', avg_user_score FROM s
