SELECT id, name
FROM profiles
WHERE id IN (SELECT by_who FROM access_log GROUP BY by_who HAVING min(access_time) > 129600)
