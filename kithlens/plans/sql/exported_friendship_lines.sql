SELECT concat(rel_id, ',', person_a, ',', person_b, ',', since_yymmdd, ',', description) AS line
FROM friendships
WHERE NOT regexp_matches(concat(since_yymmdd, description), '[,\r\n]')
