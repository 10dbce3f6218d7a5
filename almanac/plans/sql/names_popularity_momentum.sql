-- top ten names per sex by growth of births from the prior five years to the last five
WITH rows AS (SELECT * FROM baby_names WHERE gender IN ('F', 'M') AND count IS NOT NULL),
last AS (SELECT max(year) AS y FROM rows),
per AS (
  SELECT name, gender,
         CAST(sum(CASE WHEN year > y - 5 AND year <= y THEN count ELSE 0 END) AS BIGINT) AS recent_births,
         CAST(sum(CASE WHEN year > y - 10 AND year <= y - 5 THEN count ELSE 0 END) AS BIGINT) AS prior_births
  FROM rows, last WHERE year > y - 10 AND year <= y GROUP BY name, gender
),
ranked AS (
  SELECT gender, CAST(row_number() OVER (PARTITION BY gender ORDER BY recent_births - prior_births DESC, name) AS INT) AS position,
         name, recent_births, prior_births, recent_births - prior_births AS change
  FROM per
)
SELECT * FROM ranked WHERE position <= 10
