WITH current AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
step AS (
    SELECT film_id, lead(film_id) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) AS next_film_id
    FROM current JOIN inventory USING (inventory_id)
), times AS (SELECT film_id, next_film_id, count(*) AS times FROM step WHERE film_id <> next_film_id GROUP BY ALL)
SELECT film_id, (row_number() OVER (PARTITION BY film_id ORDER BY times DESC, next_film_id))::INTEGER AS position, next_film_id, times
FROM times QUALIFY position <= 5
