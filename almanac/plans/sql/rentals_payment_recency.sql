-- payments by whole months before the latest payment, capped at six
WITH p AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1), t AS (SELECT max(payment_date) AS t FROM p),
b AS (
    SELECT CASE WHEN payment_date IS NOT NULL THEN least(6,
        (year(t.t) * 12 + month(t.t)) - (year(payment_date) * 12 + month(payment_date))
        - CASE WHEN strftime(t.t, '%d%H%M%S.%f') < strftime(payment_date, '%d%H%M%S.%f') THEN 1 ELSE 0 END) + 1 END AS periods
    FROM p, t
)
SELECT CAST(count(*) AS BIGINT) AS payment_count, CAST(periods AS BIGINT) AS periods FROM b GROUP BY periods
