WITH r AS (
  SELECT rental_id, arg_max({'i': inventory_id, 'd': rental_date, 'c': customer_id}, last_update) AS v FROM rental GROUP BY rental_id),
wanted AS (
  SELECT film_id, renter.store_id, count(*) AS demand FROM r JOIN inventory ON inventory_id = v.i JOIN renter ON customer_id = v.c
  WHERE v.d >= (SELECT max(v.d) FROM r) - INTERVAL 8760 HOURS GROUP BY ALL),
held AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL),
b AS (
  SELECT film_id, store_id, coalesce(copies, 0) AS copies, coalesce(demand, 0) AS demand,
         (sum(coalesce(copies, 0)) OVER f)::BIGINT AS c, (sum(coalesce(demand, 0)) OVER f)::BIGINT AS d
  FROM held FULL JOIN wanted USING (film_id, store_id) WINDOW f AS (PARTITION BY film_id)),
s AS (SELECT *, c * demand // greatest(d, 1) AS low, row_number() OVER (PARTITION BY film_id ORDER BY c * demand % greatest(d, 1) DESC, store_id) AS place FROM b),
t AS (
  SELECT *, (CASE WHEN d = 0 THEN copies ELSE low + (place <= c - sum(low) OVER (PARTITION BY film_id))::INT END)::BIGINT AS target FROM s)
SELECT film_id, store_id, copies, demand, target, target - copies AS move FROM t WHERE copies > 0 OR target > 0
