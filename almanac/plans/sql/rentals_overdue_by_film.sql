-- per film: returned rentals and those kept past the rental duration
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT i.film_id, CAST(count(*) AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE r.return_date > r.rental_date + to_days(f.rental_duration)) AS BIGINT) AS overdue,
       100.0 * count(*) FILTER (WHERE r.return_date > r.rental_date + to_days(f.rental_duration)) / count(*) AS overdue_pct
FROM r JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
WHERE r.return_date IS NOT NULL AND r.return_date >= r.rental_date GROUP BY i.film_id
