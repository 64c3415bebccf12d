WITH RECURSIVE links AS (
    SELECT person_a AS id, person_b AS friend FROM friendships WHERE person_a <> person_b
    UNION
    SELECT person_b, person_a FROM friendships WHERE person_a <> person_b
),
likes AS (
    SELECT what_page, by_who, max(access_time) AS liked_at
    FROM access_log
    WHERE access_type = 'left a like' AND what_page IS NOT NULL AND by_who IS NOT NULL AND access_time IS NOT NULL
    GROUP BY what_page, by_who
),
parents AS (
    SELECT own.what_page, own.by_who, first(friend ORDER BY theirs.liked_at, friend) AS parent_id
    FROM likes own
    JOIN links ON id = own.by_who
    JOIN likes theirs ON theirs.by_who = friend AND theirs.what_page = own.what_page
    WHERE theirs.liked_at::HUGEINT - own.liked_at BETWEEN 1 AND 129600
    GROUP BY own.what_page, own.by_who
),
placed AS (
    SELECT what_page, by_who, by_who AS root_id, 0 AS depth FROM likes ANTI JOIN parents USING (what_page, by_who)
    UNION ALL
    SELECT parents.what_page, parents.by_who, root_id, depth + 1
    FROM placed JOIN parents ON parents.what_page = placed.what_page AND parent_id = placed.by_who
)
SELECT what_page, by_who, liked_at, parent_id, root_id, depth,
    count(*) OVER (PARTITION BY what_page, root_id) AS cascade_size
FROM likes JOIN placed USING (what_page, by_who) LEFT JOIN parents USING (what_page, by_who)
