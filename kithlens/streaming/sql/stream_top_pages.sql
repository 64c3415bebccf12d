WITH ranked AS (
    SELECT what_page AS id, (row_number() OVER (ORDER BY count(*) DESC, what_page))::INTEGER AS place,
        count(*) AS visits
    FROM access_log WHERE what_page IS NOT NULL GROUP BY what_page
)
SELECT id, place, visits, name, nationality FROM ranked JOIN profiles USING (id) WHERE place <= 10
