WITH links AS (
    SELECT person_a AS id, person_b AS friend FROM friendships WHERE person_a <> person_b
    UNION
    SELECT person_b, person_a FROM friendships WHERE person_a <> person_b
),
degrees AS (SELECT id, count(*) AS friends FROM links GROUP BY id),
sized AS (FROM links JOIN degrees USING (id) WHERE friends >= 5)
SELECT a.id AS low_id, b.id AS high_id, count(*) / (a.friends + b.friends - count(*)) AS similarity
FROM sized a JOIN sized b ON a.friend = b.friend AND a.id < b.id
GROUP BY a.id, b.id, a.friends, b.friends
HAVING similarity >= 0.5
