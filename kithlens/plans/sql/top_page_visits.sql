SELECT what_page, count(*) AS visits FROM access_log WHERE what_page IS NOT NULL
GROUP BY what_page ORDER BY visits DESC, what_page LIMIT 10
