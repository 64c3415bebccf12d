WITH links AS (
    SELECT person_a AS id, person_b AS friend FROM friendships WHERE person_a <> person_b
    UNION
    SELECT person_b, person_a FROM friendships WHERE person_a <> person_b
),
degrees AS (SELECT id, count(*) AS friends FROM links GROUP BY id),
closed AS (
    SELECT a.id, count(*) AS n
    FROM links a
    JOIN links b ON a.id = b.id AND a.friend < b.friend
    JOIN links c ON c.id = a.friend AND c.friend = b.friend
    GROUP BY a.id
)
SELECT id, friends, coalesce(n, 0) AS triangles, coalesce(n / (friends * (friends - 1) / 2), 0) AS coefficient
FROM degrees LEFT JOIN closed USING (id)
