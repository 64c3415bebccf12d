WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY what_page, by_who) AS by_same_visitor
    FROM access_log WHERE what_page IS NOT NULL
)
SELECT what_page, count(*) AS visits, count(DISTINCT by_who) AS visitors,
    count(DISTINCT by_who) FILTER (by_same_visitor > 1) AS repeat_visitors,
    count(DISTINCT by_who) FILTER (access_type = 'reported') AS reporters,
    rank() OVER (ORDER BY count(*) DESC) AS visit_rank
FROM counted
GROUP BY what_page
