-- copies without a rental in the 90 days before the latest one
WITH r AS (SELECT rental_id, max_by(struct_pack(i := inventory_id, d := rental_date, b := return_date), last_update) AS v
           FROM rental GROUP BY rental_id),
last AS (SELECT v.i AS inventory_id, max(v.d) AS last_rental_date, bool_or(v.b IS NULL) AS not_returned FROM r GROUP BY 1)
SELECT inventory_id, film_id, store_id, last_rental_date, coalesce(not_returned, false) AS not_returned
FROM inventory LEFT JOIN last USING (inventory_id)
WHERE last_rental_date IS NULL OR last_rental_date < (SELECT max(v.d) FROM r) - INTERVAL 90 DAY
