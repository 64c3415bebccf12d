SELECT *, count(*) OVER pair AS copies
FROM friendships
WHERE person_a <> person_b
WINDOW pair AS (PARTITION BY least(person_a, person_b), greatest(person_a, person_b))
QUALIFY rel_id = min(rel_id) OVER pair
