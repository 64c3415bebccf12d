WITH moves AS (
    SELECT what_page, lead(what_page) OVER oldest_first AS next_page,
        access_time - lead(access_time) OVER oldest_first AS minutes
    FROM access_log
    WHERE by_who IS NOT NULL AND what_page IS NOT NULL AND access_time IS NOT NULL
    WINDOW oldest_first AS (PARTITION BY by_who ORDER BY access_time DESC, access_id)
)
SELECT what_page, (row_number() OVER (PARTITION BY what_page ORDER BY count(*) DESC, next_page))::INTEGER AS place,
    next_page, count(*) AS moves
FROM moves
WHERE minutes <= 30 AND next_page <> what_page
GROUP BY what_page, next_page
QUALIFY place <= 5
