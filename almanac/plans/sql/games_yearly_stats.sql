-- per release year: releases, distinct platforms and publishers, mean scores rounded half away from zero
SELECT year, CAST(count(*) AS BIGINT) AS nbr_games_released, CAST(count(DISTINCT platform) AS BIGINT) AS nbr_platforms,
       CAST(count(DISTINCT publisher) AS BIGINT) AS nbr_publisher,
       CASE WHEN count(critic_score) > 0 THEN sign(sum(CAST(round(critic_score * 10) AS BIGINT))) * ((20 * abs(sum(CAST(round(critic_score * 10) AS BIGINT))) + count(critic_score)) // (2 * count(critic_score))) / 100.0 END AS avg_critic_score,
       CASE WHEN count(user_score) > 0 THEN sign(sum(CAST(round(user_score * 10) AS BIGINT))) * ((20 * abs(sum(CAST(round(user_score * 10) AS BIGINT))) + count(user_score)) // (2 * count(user_score))) / 100.0 END AS avg_user_score
FROM game_sales GROUP BY year
