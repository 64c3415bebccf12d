SELECT person_a AS user_id, person_b AS friend_id FROM friendships
UNION ALL
SELECT person_b, person_a FROM friendships
