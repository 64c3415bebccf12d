WITH ends AS (
    SELECT person_a AS id FROM friendships WHERE person_a IS NOT NULL
    UNION ALL
    SELECT person_b FROM friendships WHERE person_b IS NOT NULL
),
counts AS (SELECT id, count(*) AS friend_count FROM ends GROUP BY id)
SELECT coalesce(sum(friend_count), 0)::BIGINT AS total, count(*) AS people,
    avg(friend_count) AS mean, floor(avg(friend_count))::BIGINT AS mean_truncated
FROM counts
