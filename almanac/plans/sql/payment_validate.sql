-- payment rows breaking referential or completeness rules
SELECT DISTINCT payment_id, reason FROM (
    SELECT payment_id, 'no_date' AS reason FROM payment WHERE payment_date IS NULL
    UNION ALL SELECT payment_id, 'unknown_rental' FROM payment WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental)
    UNION ALL SELECT p.payment_id, 'other_customer' FROM payment p JOIN rental r ON r.rental_id = p.rental_id AND r.customer_id <> p.customer_id
    UNION ALL SELECT payment_id, 'unknown_customer' FROM payment WHERE customer_id NOT IN (SELECT customer_id FROM renter)
    UNION ALL SELECT payment_id, 'unknown_staff' FROM payment WHERE staff_id NOT IN (SELECT staff_id FROM staff)
)
