-- each customer's monthly rentals against the previous calendar month
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
m AS (SELECT customer_id, year(rental_date) * 12 + month(rental_date) - 1 AS mi, count(*) AS rentals FROM r GROUP BY 1, 2)
SELECT a.customer_id, strftime(make_date(CAST(a.mi // 12 AS BIGINT), CAST(a.mi % 12 + 1 AS BIGINT), 1), '%Y-%m') AS year_month,
       CAST(a.rentals AS BIGINT) AS rentals, CAST(coalesce(b.rentals, 0) AS BIGINT) AS prev_rentals,
       CAST(a.rentals - coalesce(b.rentals, 0) AS BIGINT) AS change
FROM m a LEFT JOIN m b ON b.customer_id = a.customer_id AND b.mi = a.mi - 1
