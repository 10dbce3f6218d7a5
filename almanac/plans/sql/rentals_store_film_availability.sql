-- per store, film and day on which its loans change: copies on loan at day end, held and available
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
located AS (
  SELECT i.store_id, i.film_id, CAST(r.rental_date AS DATE) AS s,
         CASE WHEN r.return_date IS NOT NULL THEN greatest(CAST(r.return_date AS DATE), CAST(r.rental_date AS DATE)) END AS e
  FROM r JOIN inventory i USING (inventory_id)
),
deltas AS (
  SELECT store_id, film_id, s AS day, 1 AS d FROM located WHERE s IS NOT NULL
  UNION ALL
  SELECT store_id, film_id, e AS day, -1 AS d FROM located WHERE e IS NOT NULL
),
per_day AS (SELECT store_id, film_id, day, sum(d) AS d FROM deltas GROUP BY 1, 2, 3),
copies AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY 1, 2)
SELECT p.store_id, p.film_id, p.day,
       CAST(sum(p.d) OVER (PARTITION BY p.store_id, p.film_id ORDER BY p.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS on_loan,
       CAST(c.copies AS BIGINT) AS copies,
       CAST(c.copies - sum(p.d) OVER (PARTITION BY p.store_id, p.film_id ORDER BY p.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS available
FROM per_day p JOIN copies c USING (store_id, film_id)
