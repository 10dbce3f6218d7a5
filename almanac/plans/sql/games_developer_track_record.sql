-- per developer: releases, units, mean critic score and share of scored releases above their year's mean
WITH y AS (
  SELECT year, sum(critic_score::DECIMAL(12,6)) AS total, count(*) AS n FROM game_sales
  WHERE critic_score IS NOT NULL AND year IS NOT NULL GROUP BY year
)
SELECT g.developer, CAST(count(*) AS BIGINT) AS releases, sum(g.total_shipped) AS units,
       avg(g.critic_score) AS avg_critic_score,
       CAST(sum(CASE WHEN y.n IS NOT NULL AND g.critic_score IS NOT NULL THEN (g.critic_score::DECIMAL(12,6) * y.n > y.total)::INT END) AS DOUBLE)
         / nullif(count(CASE WHEN y.n IS NOT NULL AND g.critic_score IS NOT NULL THEN 1 END), 0) AS above_year_avg_share
FROM game_sales g LEFT JOIN y ON y.year = g.year
WHERE g.developer IS NOT NULL
GROUP BY g.developer
