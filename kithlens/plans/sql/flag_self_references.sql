SELECT 'friendships' AS table_name, rel_id AS row_id, person_a AS source_id, person_b AS target_id,
    person_a = person_b AS is_self
FROM friendships
UNION ALL
SELECT 'access_log', access_id, by_who, what_page, by_who = what_page FROM access_log
