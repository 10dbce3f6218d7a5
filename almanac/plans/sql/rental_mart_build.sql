WITH current AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
paid AS (SELECT rental_id, count(*) AS n, sum(amount) AS amount FROM (SELECT DISTINCT ON (payment_id) * FROM payment) GROUP BY rental_id)
SELECT r.rental_id, r.customer_id, r.inventory_id, r.rental_date, r.return_date, strftime(r.rental_date, '%Y-%m') AS year_month,
    i.film_id, i.store_id, f.title, f.rental_rate, coalesce(p.n, 0) AS payments, coalesce(p.amount, 0) AS paid
FROM current r LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id LEFT JOIN paid p ON p.rental_id = r.rental_id
