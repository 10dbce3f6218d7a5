-- each distinct release row once
SELECT DISTINCT * FROM game_sales
