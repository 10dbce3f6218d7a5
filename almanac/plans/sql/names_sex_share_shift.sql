-- names whose female share of births moved by more than 0.2 from the prior ten years to the last ten
WITH rows AS (SELECT * FROM region_names WHERE gender IN ('F', 'M') AND count IS NOT NULL),
last AS (SELECT max(year) AS y FROM rows),
per AS (
  SELECT name,
         sum(CASE WHEN year > y - 20 AND year <= y - 10 THEN count ELSE 0 END) AS p,
         sum(CASE WHEN year > y - 20 AND year <= y - 10 AND gender = 'F' THEN count ELSE 0 END) AS pf,
         sum(CASE WHEN year > y - 10 AND year <= y THEN count ELSE 0 END) AS r,
         sum(CASE WHEN year > y - 10 AND year <= y AND gender = 'F' THEN count ELSE 0 END) AS rf
  FROM rows, last WHERE year > y - 20 AND year <= y GROUP BY name
)
SELECT name, pf::DOUBLE / p AS prior_female_share, rf::DOUBLE / r AS recent_female_share,
       rf::DOUBLE / r - pf::DOUBLE / p AS shift
FROM per WHERE p > 0 AND r > 0 AND abs(rf::DOUBLE / r - pf::DOUBLE / p) > 0.2
