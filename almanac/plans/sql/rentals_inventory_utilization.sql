-- per copy: rentals, days out and share of the observed period on loan
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
s AS (SELECT (epoch_us(max(rental_date)) - epoch_us(min(rental_date))) / 86400e6 AS s FROM r),
u AS (
    SELECT inventory_id, count(*) AS rentals,
           sum(CASE WHEN return_date IS NOT NULL AND return_date >= rental_date THEN (epoch_us(return_date) - epoch_us(rental_date)) / 86400e6 END) AS days_out
    FROM r GROUP BY inventory_id
)
SELECT i.inventory_id, i.film_id, i.store_id, CAST(coalesce(u.rentals, 0) AS BIGINT) AS rentals,
       CAST(coalesce(u.days_out, 0) AS DOUBLE) AS days_out,
       CASE WHEN s.s <> 0 THEN coalesce(u.days_out, 0) / s.s * 100 END AS utilization_pct
FROM inventory i LEFT JOIN u USING (inventory_id), s
