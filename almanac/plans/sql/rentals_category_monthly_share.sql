-- monthly rentals per category name and share of the month
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
rc AS (
    SELECT DISTINCT r.rental_id, strftime(r.rental_date, '%Y-%m') AS year_month, c.name AS category_name
    FROM r JOIN inventory i USING (inventory_id) JOIN film_category fc ON fc.film_id = i.film_id JOIN category c USING (category_id)
), m AS (SELECT year_month, category_name, count(*) AS rentals FROM rc GROUP BY 1, 2)
SELECT year_month, category_name, CAST(rentals AS BIGINT) AS rentals, 100.0 * rentals / sum(rentals) OVER (PARTITION BY year_month) AS share_pct FROM m
