WITH ends AS (
    SELECT person_a AS id FROM friendships WHERE person_a IS NOT NULL
    UNION ALL
    SELECT person_b FROM friendships WHERE person_b IS NOT NULL
),
counts AS (SELECT id, count(*) AS friend_count FROM ends GROUP BY id)
SELECT id, name, coalesce(friend_count, 0) AS friend_count FROM profiles LEFT JOIN counts USING (id)
