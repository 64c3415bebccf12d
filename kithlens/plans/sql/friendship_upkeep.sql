WITH pairs AS (
    SELECT DISTINCT least(person_a, person_b) AS low_id, greatest(person_a, person_b) AS high_id
    FROM friendships
    WHERE person_a <> person_b
),
traffic AS (
    SELECT by_who, what_page, count(*) AS visits, min(access_time) <= 129600 AS recent FROM access_log GROUP BY ALL
)
SELECT low_id, high_id, coalesce(up.visits, 0) AS visits_by_low, coalesce(down.visits, 0) AS visits_by_high,
    CASE
        WHEN up.recent AND down.recent THEN 'mutual'
        WHEN up.recent OR down.recent THEN 'one_way'
        WHEN visits_by_low + visits_by_high > 0 THEN 'faded'
        ELSE 'never'
    END AS upkeep
FROM pairs
LEFT JOIN traffic up ON up.by_who = low_id AND up.what_page = high_id
LEFT JOIN traffic down ON down.by_who = high_id AND down.what_page = low_id
