SELECT id, name,
    (SELECT count(*) FROM access_log WHERE by_who = id) AS made,
    (SELECT count(*) FROM access_log WHERE what_page = id) AS received
FROM profiles
