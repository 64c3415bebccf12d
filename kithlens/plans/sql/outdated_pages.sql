SELECT id, name,
    (SELECT min(access_time) FROM access_log WHERE by_who = id) AS last_access,
    (SELECT count(DISTINCT by_who) FROM access_log WHERE what_page = id AND access_time <= 129600) AS recent_visitors
FROM profiles
WHERE NOT EXISTS (SELECT 1 FROM access_log WHERE by_who = id AND access_time <= 129600)
