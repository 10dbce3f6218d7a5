-- one row per payment, newest version winning
WITH p AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1)
SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date, last_update FROM p
