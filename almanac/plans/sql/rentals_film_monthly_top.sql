-- ten most rented films of each month
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
m AS (SELECT strftime(r.rental_date, '%Y-%m') AS year_month, i.film_id, count(*) AS rentals FROM r JOIN inventory i USING (inventory_id) GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY rentals DESC, film_id ASC) AS position FROM m)
SELECT year_month, CAST(position AS INTEGER) AS position, film_id, f.title, CAST(rentals AS BIGINT) AS rentals
FROM o LEFT JOIN film f USING (film_id) WHERE position <= 10
