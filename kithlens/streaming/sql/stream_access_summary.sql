SELECT by_who, count(*) AS total_accesses, count(DISTINCT what_page) AS distinct_pages
FROM access_log WHERE by_who IS NOT NULL GROUP BY by_who
