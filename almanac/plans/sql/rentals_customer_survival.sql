WITH r AS (SELECT rental_id, arg_max(customer_id, last_update) AS customer_id, arg_max(rental_date, last_update) AS rental_date FROM rental GROUP BY rental_id),
stays AS (
  SELECT date_diff('second', min(rental_date), max(rental_date)) // 86400 AS days,
         max(rental_date) < (SELECT max(rental_date) FROM r) - INTERVAL 4320 HOURS AS lost
  FROM r GROUP BY customer_id),
steps AS (
  SELECT days, (SELECT count(*) FROM stays s WHERE s.days >= d.days) AS at_risk, count(*) AS lost
  FROM stays d WHERE lost GROUP BY days)
SELECT days, at_risk, lost, product(1 - lost / at_risk) OVER (ORDER BY days) AS survival FROM steps
