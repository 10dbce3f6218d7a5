-- per film: distinct customers and those renting it twice or more
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
fc AS (SELECT i.film_id, r.customer_id, count(*) AS n FROM r JOIN inventory i USING (inventory_id) GROUP BY 1, 2)
SELECT film_id, CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM fc GROUP BY film_id
