WITH r AS (
  SELECT rental_id, arg_max({'i': inventory_id, 'd': rental_date, 'b': return_date}, last_update) AS v FROM rental GROUP BY rental_id),
o AS (
  SELECT rental_id, v.i AS inventory_id, v.d AS rental_date, v.b AS return_date,
         lead(rental_id) OVER w AS next_rental_id, lead(v.d) OVER w AS next_rental_date
  FROM r WINDOW w AS (PARTITION BY v.i ORDER BY v.d, rental_id))
SELECT *, CASE WHEN return_date IS NULL THEN 'no_return' ELSE 'overlap' END AS reason
FROM o WHERE next_rental_id IS NOT NULL AND (return_date IS NULL OR return_date > next_rental_date)
