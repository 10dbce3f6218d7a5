-- rental rows breaking referential or time rules
WITH d AS (SELECT DISTINCT * FROM rental)
SELECT DISTINCT rental_id, last_update, reason FROM (
    SELECT rental_id, last_update, 'unknown_inventory' AS reason FROM d WHERE inventory_id NOT IN (SELECT inventory_id FROM inventory)
    UNION ALL SELECT rental_id, last_update, 'unknown_customer' FROM d WHERE customer_id NOT IN (SELECT customer_id FROM renter)
    UNION ALL SELECT rental_id, last_update, 'unknown_staff' FROM d WHERE staff_id NOT IN (SELECT staff_id FROM staff)
    UNION ALL SELECT rental_id, last_update, 'return_before_rental' FROM d WHERE return_date IS NOT NULL AND return_date < rental_date
)
