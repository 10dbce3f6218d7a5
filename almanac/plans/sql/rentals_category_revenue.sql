-- rentals and list-price revenue per category name, ranked by revenue
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pf AS (SELECT i.film_id, count(*) AS n FROM r JOIN inventory i USING (inventory_id) GROUP BY i.film_id),
c AS (
    SELECT cat.name AS category_name, CAST(sum(pf.n) AS BIGINT) AS total_rentals_category,
           CAST(sum(f.rental_rate * pf.n) AS DECIMAL(38, 2)) AS total_revenue
    FROM pf JOIN film f USING (film_id) JOIN film_category fc USING (film_id) JOIN category cat USING (category_id)
    GROUP BY cat.name
)
SELECT category_name, total_rentals_category, total_revenue,
       CAST(total_revenue AS DOUBLE) / total_rentals_category AS average_revenue_per_rental,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS rank_by_revenue
FROM c
