WITH links AS (
    SELECT person_a AS id, person_b AS friend FROM friendships WHERE person_a <> person_b
    UNION
    SELECT person_b, person_a FROM friendships WHERE person_a <> person_b
),
two_steps AS (
    SELECT DISTINCT by_who, what_page
    FROM (SELECT DISTINCT by_who, what_page FROM access_log)
    JOIN links a ON a.id = by_who JOIN links b ON b.id = what_page AND b.friend = a.friend
),
sourced AS (
    SELECT v.what_page,
        CASE
            WHEN v.by_who IS NULL THEN 'unknown'
            WHEN v.by_who = v.what_page THEN 'self'
            WHEN links.id IS NOT NULL THEN 'friend'
            WHEN two_steps.by_who IS NOT NULL THEN 'friend of friend'
            ELSE 'stranger'
        END AS source
    FROM access_log v
    LEFT JOIN links ON links.id = v.by_who AND links.friend = v.what_page
    LEFT JOIN two_steps ON two_steps.by_who = v.by_who AND two_steps.what_page = v.what_page
    WHERE v.what_page IS NOT NULL
)
SELECT what_page, count(*) FILTER (source = 'unknown') AS from_unknown, count(*) FILTER (source = 'self') AS from_self,
    count(*) FILTER (source = 'friend') AS from_friends,
    count(*) FILTER (source = 'friend of friend') AS from_friends_of_friends,
    count(*) FILTER (source = 'stranger') AS from_strangers
FROM sourced
GROUP BY what_page
