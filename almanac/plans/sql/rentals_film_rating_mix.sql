-- monthly rentals and list-price revenue per film rating, with the rating's share of the month
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
m AS (
  SELECT strftime(r.rental_date, '%Y-%m') AS year_month, f.rating,
         count(*) AS rentals, sum(f.rental_rate) AS revenue
  FROM r JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
  GROUP BY 1, 2
)
SELECT year_month, rating, CAST(rentals AS BIGINT) AS rentals, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       rentals * 100.0 / sum(rentals) OVER (PARTITION BY year_month) AS share_pct
FROM m
