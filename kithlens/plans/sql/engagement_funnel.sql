WITH steps AS (SELECT * FROM access_log WHERE by_who <> what_page AND access_time IS NOT NULL)
SELECT viewed.what_page, count(DISTINCT viewed.by_who) AS viewers, count(DISTINCT reacted.by_who) AS engaged,
    count(DISTINCT added.by_who) AS befriended
FROM steps viewed
LEFT JOIN (SELECT * FROM steps WHERE access_type IN ('left a like', 'left a note')) reacted
    ON reacted.by_who = viewed.by_who AND reacted.what_page = viewed.what_page
    AND reacted.access_time < viewed.access_time
LEFT JOIN (SELECT * FROM steps WHERE access_type = 'added a friendship') added
    ON added.by_who = reacted.by_who AND added.what_page = reacted.what_page
    AND added.access_time < reacted.access_time
WHERE viewed.access_type = 'just viewed'
GROUP BY viewed.what_page
