SELECT concat(name, chr(9), 'Total: ', count(by_who), ' , Distinct: ', count(DISTINCT what_page)) AS line
FROM profiles LEFT JOIN access_log ON by_who = id
WHERE NOT regexp_matches(coalesce(name, ''), '[\t\r\n]')
GROUP BY id, name
