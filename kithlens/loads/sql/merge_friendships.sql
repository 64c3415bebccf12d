WITH good AS (
    SELECT line_id, file_name,
        try_cast(f[1] AS BIGINT) AS rel_id,
        try_cast(f[2] AS BIGINT) AS person_a,
        try_cast(f[3] AS BIGINT) AS person_b,
        nullif(f[4], '') AS since_yymmdd,
        nullif(f[5], '') AS description
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM friendship_lines)
    WHERE len(f) = 5 AND f[1] <> ''
        AND (f[1] = '' OR regexp_full_match(f[1], '-?[0-9]+') AND rel_id IS NOT NULL)
        AND (f[2] = '' OR regexp_full_match(f[2], '-?[0-9]+') AND person_a IS NOT NULL)
        AND (f[3] = '' OR regexp_full_match(f[3], '-?[0-9]+') AND person_b IS NOT NULL)
),
firsts AS (FROM good QUALIFY line_id = min(line_id) OVER (PARTITION BY rel_id))
SELECT *, false AS added FROM friendships
UNION ALL
SELECT rel_id, person_a, person_b, since_yymmdd, description, true
FROM firsts n
WHERE person_a <> person_b AND rel_id NOT IN (SELECT rel_id FROM friendships)
    AND NOT EXISTS (SELECT 1 FROM friendships s WHERE s.person_a = n.person_a AND s.person_b = n.person_b)
    AND NOT EXISTS (SELECT 1 FROM friendships s WHERE s.person_a = n.person_b AND s.person_b = n.person_a)
QUALIFY line_id = min(line_id) OVER (PARTITION BY least(person_a, person_b), greatest(person_a, person_b))
