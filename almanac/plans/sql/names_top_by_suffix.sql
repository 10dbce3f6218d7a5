-- the 10 most given female names of 2014 ending in 'a', ignoring ASCII case
SELECT name, gender, "count" FROM baby_names
WHERE gender = 'F' AND year = 2014
  AND ends_with(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'a')
ORDER BY "count" DESC NULLS LAST, name ASC LIMIT 10
