WITH links AS (
    SELECT person_a AS user_id, person_b AS friend_id FROM friendships WHERE person_a <> person_b
    UNION
    SELECT person_b, person_a FROM friendships WHERE person_a <> person_b
),
stories AS (
    SELECT user_id, what_page, first(friend_id ORDER BY access_time, friend_id) AS friend_id,
        min(access_time) AS access_time, count(DISTINCT friend_id) AS acting_friends
    FROM links JOIN access_log ON by_who = friend_id
    WHERE access_type IN ('left a like', 'left a note') AND access_time IS NOT NULL AND what_page <> user_id
    GROUP BY user_id, what_page
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY access_time, what_page))::INT AS place,
    what_page, friend_id, access_time, acting_friends
FROM stories
QUALIFY place <= 10
