-- positions 101 to 150 of customers by rentals
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
c AS (SELECT customer_id, count(*) AS total_rentals FROM r GROUP BY customer_id),
o AS (SELECT row_number() OVER (ORDER BY total_rentals DESC, customer_id ASC) AS position, customer_id, total_rentals FROM c)
SELECT CAST(position AS BIGINT) AS position, customer_id, CAST(total_rentals AS BIGINT) AS total_rentals FROM o
WHERE position BETWEEN 101 AND 150
