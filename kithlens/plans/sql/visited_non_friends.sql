SELECT by_who, what_page FROM access_log WHERE by_who IS NOT NULL AND what_page IS NOT NULL
EXCEPT SELECT person_a, person_b FROM friendships
EXCEPT SELECT person_b, person_a FROM friendships
