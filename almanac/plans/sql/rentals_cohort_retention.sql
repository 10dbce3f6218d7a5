-- share of each first-month cohort renting in later months
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
act AS (SELECT DISTINCT customer_id, year(rental_date) * 12 + month(rental_date) - 1 AS m FROM r),
coh AS (SELECT customer_id, min(m) AS c FROM act GROUP BY customer_id),
size AS (SELECT c, count(*) AS cohort_size FROM coh GROUP BY c),
x AS (SELECT coh.c, act.m - coh.c AS months_since, count(*) AS active_customers FROM act JOIN coh USING (customer_id) GROUP BY 1, 2)
SELECT strftime(make_date(CAST(x.c // 12 AS BIGINT), CAST(x.c % 12 + 1 AS BIGINT), 1), '%Y-%m') AS cohort,
       CAST(months_since AS INTEGER) AS months_since, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_customers AS BIGINT) AS active_customers, 100.0 * active_customers / cohort_size AS retention_pct
FROM x JOIN size USING (c)
