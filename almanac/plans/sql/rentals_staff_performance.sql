-- monthly payments per employee with change, rank and running total
WITH p AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1),
m AS (
    SELECT p.staff_id, strftime(p.payment_date, '%Y-%m') AS year_month_payment,
           any_value(s.first_name || ' ' || s.last_name) AS staff_name, count(*) AS total_transactions,
           CAST(sum(p.amount) AS DECIMAL(38, 2)) AS total_revenue
    FROM p JOIN staff s USING (staff_id) WHERE p.payment_date IS NOT NULL GROUP BY 1, 2
), l AS (
    SELECT *, lag(total_revenue) OVER (PARTITION BY staff_id ORDER BY year_month_payment) AS previous_month_revenue FROM m
)
SELECT year_month_payment, staff_name, CAST(total_transactions AS BIGINT) AS total_transactions, total_revenue,
       previous_month_revenue,
       CASE WHEN previous_month_revenue <> 0 THEN CAST(
           sign((total_revenue - previous_month_revenue) * previous_month_revenue)
           * ((2 * abs(CAST((total_revenue - previous_month_revenue) * 100 AS HUGEINT)) * 10000 + abs(CAST(previous_month_revenue * 100 AS HUGEINT)))
              // (2 * abs(CAST(previous_month_revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS revenue_change_pct,
       CAST(rank() OVER (PARTITION BY year_month_payment ORDER BY total_revenue DESC) AS BIGINT) AS rank_in_month,
       CAST(sum(total_revenue) OVER (PARTITION BY staff_id ORDER BY year_month_payment ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS cumulative_revenue
FROM l
