-- rentals per store of the copy, weekday (1 is Monday) and hour
SELECT i.store_id, isodow(r.rental_date)::INT AS weekday, hour(r.rental_date)::INT AS hour, count(*)::BIGINT AS rentals
FROM (SELECT rental_id, arg_max(inventory_id, last_update) AS inventory_id, arg_max(rental_date, last_update) AS rental_date
      FROM rental GROUP BY rental_id) r JOIN inventory i USING (inventory_id)
GROUP BY ALL
