WITH RECURSIVE links AS (
    SELECT person_a AS id, person_b AS friend FROM friendships WHERE person_a <> person_b
    UNION
    SELECT person_b, person_a FROM friendships WHERE person_a <> person_b
),
degrees AS (SELECT id, count(*) AS friends FROM links GROUP BY id),
reached (id, hops, via) USING KEY (id) AS (
    (SELECT id, 0, NULL::BIGINT FROM degrees ORDER BY friends DESC, id LIMIT 1)
    UNION ALL
    SELECT friend, min(hops) + 1, min(id)
    FROM reached JOIN links USING (id)
    WHERE friend NOT IN (SELECT id FROM recurring.reached)
    GROUP BY friend
)
SELECT id, hops, via FROM degrees LEFT JOIN reached USING (id)
