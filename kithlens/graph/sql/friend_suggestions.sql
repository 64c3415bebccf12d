WITH links AS (
    SELECT person_a AS id, person_b AS friend FROM friendships WHERE person_a <> person_b
    UNION
    SELECT person_b, person_a FROM friendships WHERE person_a <> person_b
),
candidates AS (
    SELECT a.id AS user_id, b.id AS suggested_id, count(*) AS mutual_count
    FROM links a JOIN links b ON a.friend = b.friend AND a.id <> b.id
    GROUP BY ALL HAVING mutual_count >= 2
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, suggested_id))::INTEGER AS place,
    suggested_id, mutual_count
FROM candidates ANTI JOIN links ON id = user_id AND friend = suggested_id
QUALIFY place <= 10
