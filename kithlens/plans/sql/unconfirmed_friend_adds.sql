SELECT access_id, by_who, what_page, access_time
FROM access_log
WHERE access_type = 'added a friendship'
    AND NOT EXISTS (SELECT 1 FROM friendships WHERE person_a = by_who AND person_b = what_page)
    AND NOT EXISTS (SELECT 1 FROM friendships WHERE person_b = by_who AND person_a = what_page)
