WITH daily AS (
    SELECT what_page, floor(access_time / 1440)::BIGINT AS days_ago, count(*) AS visits
    FROM access_log WHERE what_page IS NOT NULL AND access_time IS NOT NULL
    GROUP BY ALL
)
SELECT d.what_page, d.days_ago, d.visits, coalesce(sum(e.visits), 0)::BIGINT AS week_before
FROM daily d LEFT JOIN daily e ON e.what_page = d.what_page AND e.days_ago BETWEEN d.days_ago + 1 AND d.days_ago + 7
WHERE d.visits >= 10
GROUP BY d.what_page, d.days_ago, d.visits
HAVING d.visits > week_before
