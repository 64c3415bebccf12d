WITH first_pass AS (
    SELECT id, nationality, CASE WHEN count(*) OVER (PARTITION BY nationality, hobby) >= 5 THEN hobby END AS hobby
    FROM profiles
)
SELECT sha256('release-1:' || id) AS pseudonym,
    CASE WHEN count(*) OVER (PARTITION BY nationality, hobby) >= 5 THEN nationality END AS nationality,
    hobby,
    (SELECT count(*) FROM friendships WHERE person_a = id)
        + (SELECT count(*) FROM friendships WHERE person_b = id) AS friend_count,
    (SELECT count(*) FROM access_log WHERE by_who = id) AS total_accesses,
    (SELECT count(*) FROM access_log WHERE what_page = id) AS visits_received
FROM first_pass
