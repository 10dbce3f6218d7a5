-- monthly payments and revenue per store with change since its previous month
WITH p AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1),
m AS (
    SELECT s.store_id, strftime(p.payment_date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS payments,
           CAST(sum(p.amount) AS DECIMAL(38, 2)) AS revenue
    FROM p JOIN staff s USING (staff_id) WHERE p.payment_date IS NOT NULL GROUP BY 1, 2
), l AS (SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY year_month) AS previous_revenue FROM m)
SELECT store_id, year_month, payments, revenue, previous_revenue,
       CASE WHEN previous_revenue <> 0 THEN CAST(revenue - previous_revenue AS DOUBLE) / CAST(previous_revenue AS DOUBLE) * 100 END AS change_pct
FROM l
