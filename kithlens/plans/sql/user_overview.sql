WITH ends AS (
    SELECT person_a AS id FROM friendships WHERE person_a IS NOT NULL
    UNION ALL
    SELECT person_b FROM friendships WHERE person_b IS NOT NULL
),
counts AS (SELECT id, count(*) AS friend_count FROM ends GROUP BY id),
made AS (
    SELECT by_who AS id, count(*) AS total, count(DISTINCT what_page) AS pages, min(access_time) AS last_access
    FROM access_log GROUP BY by_who
),
received AS (SELECT what_page AS id, count(*) AS visits FROM access_log GROUP BY what_page),
neglected AS (
    SELECT id, count(friend) AS unvisited
    FROM (
        (SELECT person_a AS id, person_b AS friend FROM friendships UNION SELECT person_b, person_a FROM friendships)
        EXCEPT
        SELECT by_who, what_page FROM access_log
    )
    GROUP BY id
)
SELECT id, coalesce(counts.friend_count, 0) AS friend_count, coalesce(total, 0) AS total_accesses,
    coalesce(pages, 0) AS distinct_pages, last_access, coalesce(visits, 0) AS visits_received,
    coalesce(unvisited, 0) AS unvisited_friends, coalesce(last_access > 129600, false) AS is_inactive,
    coalesce(counts.friend_count > (SELECT avg(friend_count) FROM counts), false) AS is_popular
FROM profiles
LEFT JOIN counts USING (id) LEFT JOIN made USING (id) LEFT JOIN received USING (id) LEFT JOIN neglected USING (id)
