WITH paid AS (SELECT DISTINCT ON (payment_id) * FROM payment WHERE payment_date IS NOT NULL),
joined AS (SELECT customer_id, date_trunc('month', min(rental_date)) AS start FROM rental GROUP BY customer_id),
months AS (
    SELECT customer_id, start, unnest(generate_series(start, (SELECT date_trunc('month', max(payment_date)) FROM paid), INTERVAL 1 MONTH)) AS month
    FROM joined
), spent AS (SELECT customer_id, date_trunc('month', payment_date) AS month, sum(amount) AS amount FROM paid GROUP BY ALL)
SELECT datediff('month', start, month)::INTEGER AS months_since_first, count(*) AS customers,
    coalesce(sum(amount), 0) AS revenue, coalesce(sum(amount), 0)::DOUBLE / count(*) AS revenue_per_customer
FROM months LEFT JOIN spent USING (customer_id, month) GROUP BY ALL
