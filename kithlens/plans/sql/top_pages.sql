SELECT id, name, nationality
FROM profiles
WHERE id IN (
    SELECT what_page FROM access_log WHERE what_page IS NOT NULL
    GROUP BY what_page ORDER BY count(*) DESC, what_page LIMIT 10
)
