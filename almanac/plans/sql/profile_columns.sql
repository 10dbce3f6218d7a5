-- nulls, distinct values and extremes of every column of baby_names
SELECT 'id' AS column_name, CAST(count(*) - count(id) AS BIGINT) AS missing_values, CAST(count(DISTINCT id) AS BIGINT) AS distinct_values, CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM baby_names
UNION ALL SELECT 'name', count(*) - count(name), count(DISTINCT name), min(name), max(name) FROM baby_names
UNION ALL SELECT 'year', count(*) - count(year), count(DISTINCT year), CAST(min(year) AS VARCHAR), CAST(max(year) AS VARCHAR) FROM baby_names
UNION ALL SELECT 'gender', count(*) - count(gender), count(DISTINCT gender), min(gender), max(gender) FROM baby_names
UNION ALL SELECT 'count', count(*) - count("count"), count(DISTINCT "count"), CAST(min("count") AS VARCHAR), CAST(max("count") AS VARCHAR) FROM baby_names
