WITH known AS (SELECT * FROM friendships WHERE person_a IS NOT NULL AND person_b IS NOT NULL)
(SELECT person_a AS user_id, person_b AS friend_id FROM known UNION SELECT person_b, person_a FROM known)
EXCEPT
SELECT by_who, what_page FROM access_log
