-- per film: payments within a day of its rentals against replacement cost, top cast member, dense rank
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1), p AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1),
pairs AS (
    SELECT i.film_id, p.amount FROM r JOIN p ON p.customer_id = r.customer_id
        AND p.payment_date BETWEEN r.rental_date AND r.rental_date + INTERVAL 1 DAY
    JOIN inventory i USING (inventory_id)
), credits AS (SELECT actor_id, count(*) AS films FROM film_actor GROUP BY actor_id),
top AS (
    SELECT film_id, a.first_name || ' ' || a.last_name AS top_actor_name FROM (
        SELECT fa.film_id, fa.actor_id, row_number() OVER (PARTITION BY fa.film_id ORDER BY c.films DESC, fa.actor_id ASC) AS rn
        FROM film_actor fa JOIN credits c USING (actor_id)
    ) x JOIN actor a USING (actor_id) WHERE rn = 1
), per AS (
    SELECT f.film_id, f.title AS film_title, count(*) AS total_rentals, CAST(sum(pairs.amount) AS DECIMAL(38, 2)) AS total_revenue,
           CAST(sum(f.replacement_cost) AS DECIMAL(38, 2)) AS total_replacement_cost
    FROM pairs JOIN film f USING (film_id) GROUP BY f.film_id, f.title
)
SELECT film_title, CAST(total_rentals AS BIGINT) AS total_rentals, total_revenue, total_replacement_cost,
       CASE WHEN total_replacement_cost <> 0 THEN CAST(total_revenue AS DOUBLE) * 100 / CAST(total_replacement_cost AS DOUBLE) END AS profitability_ratio,
       top.top_actor_name, CAST(dense_rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS film_rank
FROM per LEFT JOIN top USING (film_id)
