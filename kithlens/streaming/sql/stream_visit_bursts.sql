SELECT by_who, floor(access_time / 10)::BIGINT * 10 AS slot_from, count(DISTINCT what_page) AS distinct_pages
FROM access_log
WHERE by_who IS NOT NULL AND access_time IS NOT NULL
GROUP BY ALL
HAVING distinct_pages >= 15
