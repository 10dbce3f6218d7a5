-- per actor: films and rentals with linked payments, revenue and dense rank
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1), p AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1),
linked AS (
    SELECT DISTINCT fa.actor_id, i.film_id, p.rental_id, p.payment_id, p.amount
    FROM p JOIN r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film_actor fa ON fa.film_id = i.film_id
), a AS (
    SELECT actor_id, count(DISTINCT film_id) AS films, count(DISTINCT rental_id) AS rentals, CAST(sum(amount) AS DECIMAL(38, 2)) AS revenue
    FROM linked GROUP BY actor_id
)
SELECT a.actor_id, x.first_name || ' ' || x.last_name AS actor_name, CAST(films AS BIGINT) AS films, CAST(rentals AS BIGINT) AS rentals,
       revenue, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS BIGINT) AS revenue_rank
FROM a JOIN actor x USING (actor_id)
