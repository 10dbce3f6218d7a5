-- current state of each rental: its version with the greatest last_update
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM r
