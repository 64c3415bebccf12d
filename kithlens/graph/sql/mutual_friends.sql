WITH links AS (
    SELECT person_a AS id, person_b AS friend FROM friendships WHERE person_a <> person_b
    UNION
    SELECT person_b, person_a FROM friendships WHERE person_a <> person_b
),
lists AS (SELECT id, list(friend) AS friends FROM links GROUP BY id)
SELECT a.id AS low_id, b.id AS high_id, len(list_intersect(a.friends, b.friends)) AS mutual_count,
    mutual_count / nullif(len(a.friends) + len(b.friends) - 2 - mutual_count, 0) AS overlap
FROM links JOIN lists a ON a.id = links.id JOIN lists b ON b.id = links.friend
WHERE a.id < b.id
