-- per publisher: mean critic and user scores and their mean gap on releases with both
SELECT publisher, CAST(count(*) AS BIGINT) AS scored_releases, avg(critic_score) AS avg_critic, avg(user_score) AS avg_user,
       avg(user_score - critic_score) AS avg_gap
FROM game_sales WHERE critic_score IS NOT NULL AND user_score IS NOT NULL GROUP BY publisher
