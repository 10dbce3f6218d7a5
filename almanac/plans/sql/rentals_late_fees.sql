-- per customer and month of return: late returns, calendar days beyond the rental duration, fees at 1.00 a day
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
late AS (
  SELECT r.customer_id, strftime(r.return_date, '%Y-%m') AS year_month,
         datediff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) - f.rental_duration AS late
  FROM r JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NOT NULL
)
SELECT customer_id, year_month, CAST(count(*) AS BIGINT) AS late_returns, CAST(sum(late) AS BIGINT) AS late_days,
       CAST(sum(late) * 1.00 AS DECIMAL(38,2)) AS fees
FROM late WHERE late > 0 GROUP BY customer_id, year_month
