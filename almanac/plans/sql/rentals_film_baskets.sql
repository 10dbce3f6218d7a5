WITH r AS (SELECT rental_id, arg_max(customer_id, last_update) AS customer_id, arg_max(inventory_id, last_update) AS inventory_id FROM rental GROUP BY rental_id),
owned AS (SELECT DISTINCT customer_id, film_id FROM r JOIN inventory USING (inventory_id)),
n AS (SELECT count(DISTINCT customer_id) AS n FROM owned),
alone AS (SELECT film_id, count(*) / any_value(n) AS share FROM owned, n GROUP BY film_id HAVING 20 * count(*) >= any_value(n)),
common AS (SELECT customer_id, film_id, share FROM owned JOIN alone USING (film_id)),
sets AS (
  SELECT a.film_id AS film_1, b.film_id AS film_2, NULL::BIGINT AS film_3, count(*) AS baskets, any_value(a.share * b.share) AS chance
  FROM common a JOIN common b ON a.customer_id = b.customer_id AND a.film_id < b.film_id GROUP BY ALL
  UNION ALL
  SELECT a.film_id, b.film_id, c.film_id, count(*), any_value(a.share * b.share * c.share)
  FROM common a JOIN common b ON a.customer_id = b.customer_id AND a.film_id < b.film_id
  JOIN common c ON b.customer_id = c.customer_id AND b.film_id < c.film_id GROUP BY ALL)
SELECT film_1, film_2, film_3, baskets, baskets / n AS support, baskets / n / chance AS lift
FROM sets, n WHERE baskets >= 2 AND 20 * baskets >= n
