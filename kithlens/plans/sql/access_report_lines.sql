SELECT name, 'Total: ' || count(by_who) || ' , Distinct: ' || count(DISTINCT what_page) AS report
FROM profiles LEFT JOIN access_log ON by_who = id
GROUP BY id, name
