WITH paid AS (SELECT DISTINCT ON (payment_id) * FROM payment),
back AS (SELECT payment_id, sum(amount) AS amount FROM (SELECT DISTINCT ON (refund_id) * FROM refund) GROUP BY payment_id)
SELECT s.store_id, strftime(p.payment_date, '%Y-%m') AS year_month, count(*) AS payments, sum(p.amount) AS revenue,
    count(b.payment_id) AS refunded_payments, coalesce(sum(b.amount), 0) AS refunded,
    count(b.payment_id) * 100.0 / count(*) AS refund_rate_pct
FROM paid p JOIN staff s USING (staff_id) LEFT JOIN back b ON b.payment_id = p.payment_id
WHERE p.payment_date IS NOT NULL GROUP BY ALL
