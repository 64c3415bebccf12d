WITH purged AS (
    SELECT id FROM profiles JOIN access_log ON by_who = id GROUP BY id HAVING min(access_time) > 129600
),
ties AS (FROM friendships ANTI JOIN purged a ON a.id = person_a ANTI JOIN purged b ON b.id = person_b),
visits AS (FROM access_log ANTI JOIN purged a ON a.id = by_who ANTI JOIN purged b ON b.id = what_page)
SELECT id,
    (SELECT count(*) FROM ties WHERE person_a = id) + (SELECT count(*) FROM ties WHERE person_b = id) AS friend_count,
    (SELECT count(*) FROM visits WHERE by_who = id) AS total_accesses,
    (SELECT count(*) FROM visits WHERE what_page = id) AS visits_received
FROM profiles ANTI JOIN purged USING (id)
