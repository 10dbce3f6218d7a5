-- per customer: film rates of their rentals, late fees at 1.00 per calendar day beyond the rental duration, payments and the balance
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
p AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1),
rows AS (
  SELECT r.customer_id, r.rental_date, f.rental_rate,
         CASE WHEN r.return_date IS NOT NULL
                   AND datediff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) > f.rental_duration
              THEN datediff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) - f.rental_duration
              ELSE 0 END AS late_days
  FROM r LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id
  WHERE r.customer_id IS NOT NULL
),
owed AS (
  SELECT customer_id, count(*) AS rentals, max(rental_date) AS last_rental_date,
         coalesce(sum(rental_rate), 0) AS rental_fees, sum(late_days) AS late_days
  FROM rows GROUP BY customer_id
),
paid AS (SELECT customer_id, sum(amount) AS paid FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(coalesce(o.rentals, 0) AS BIGINT) AS rentals, o.last_rental_date,
       CAST(coalesce(o.rental_fees, 0) AS DECIMAL(38,2)) AS rental_fees,
       CAST(coalesce(o.late_days, 0) * 1.00 AS DECIMAL(38,2)) AS late_fees,
       CAST(coalesce(d.paid, 0) AS DECIMAL(38,2)) AS paid,
       CAST(coalesce(d.paid, 0) - coalesce(o.rental_fees, 0) - coalesce(o.late_days, 0) * 1.00 AS DECIMAL(38,2)) AS balance
FROM owed o FULL JOIN paid d USING (customer_id)
