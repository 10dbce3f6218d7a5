-- rentals out on loan at the end of each day
WITH r AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
d AS (SELECT CAST(g AS DATE) AS day FROM (SELECT min(CAST(rental_date AS DATE)) AS lo, max(CAST(rental_date AS DATE)) AS hi FROM r), range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(g))
SELECT d.day, CAST(count(r.rental_id) AS BIGINT) AS on_loan
FROM d LEFT JOIN r ON r.rental_date < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP)
    AND (r.return_date IS NULL OR r.return_date >= CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP))
GROUP BY d.day
