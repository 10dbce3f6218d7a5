-- rentals per month and customer full name, ranked in the month, with the month total
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
m AS (
    SELECT strftime(r.rental_date, '%Y-%m') AS year_month_rental, c.first_name || ' ' || c.last_name AS customer_name,
           count(*) AS total_rentals
    FROM r JOIN renter c USING (customer_id) GROUP BY 1, 2
)
SELECT year_month_rental, customer_name, CAST(total_rentals AS BIGINT) AS total_rentals,
       CAST(rank() OVER (PARTITION BY year_month_rental ORDER BY total_rentals DESC) AS BIGINT) AS rank_customers,
       CAST(sum(total_rentals) OVER (PARTITION BY year_month_rental) AS BIGINT) AS total_rentals_in_month
FROM m
