WITH ranked AS (
    SELECT nationality,
        (row_number() OVER (PARTITION BY nationality ORDER BY count(*) DESC, what_page))::INTEGER AS place,
        what_page, count(*) AS visits
    FROM access_log JOIN profiles ON id = by_who
    WHERE nationality IS NOT NULL AND what_page IS NOT NULL
    GROUP BY nationality, what_page
)
SELECT ranked.*, name AS owner_name FROM ranked LEFT JOIN profiles ON id = what_page WHERE place <= 10
