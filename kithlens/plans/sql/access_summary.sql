SELECT id, name, count(by_who) AS total_accesses, count(DISTINCT what_page) AS distinct_pages,
    'Total: ' || total_accesses || ' , Distinct: ' || distinct_pages AS report
FROM profiles LEFT JOIN access_log ON by_who = id
GROUP BY id, name
