WITH versions AS (
  SELECT *, lead(last_update) OVER (PARTITION BY rental_id ORDER BY last_update) AS valid_to
  FROM (SELECT DISTINCT * FROM rental)),
years AS (SELECT unnest(range(year(min(last_update)) + 1, year(max(last_update)) + 1)) AS y FROM rental),
moments AS (SELECT make_timestamp(y, 1, 1, 0, 0, 0) AS moment FROM years)
SELECT moment, rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update AS valid_from, valid_to
FROM moments JOIN versions ON last_update <= moment AND (valid_to IS NULL OR moment < valid_to)
