WITH lines AS (
    SELECT 'profile_lines' AS table_name, *, [1] AS longs, [4] AS ints FROM profile_lines
    UNION ALL SELECT 'friendship_lines', *, [1, 2, 3], [] FROM friendship_lines
    UNION ALL SELECT 'access_lines', *, [1, 2, 3, 5], [] FROM access_lines
)
SELECT table_name, line_id, file_name,
    CASE
        WHEN raw_line IS NULL OR regexp_full_match(raw_line, ' *') THEN 'blank'
        WHEN len(f) <> 5 THEN 'field_count'
        WHEN f[1] = '' THEN 'missing_id'
        WHEN len([i FOR i IN longs || ints IF NOT regexp_full_match(f[i], '(-?[0-9]+)?')]) > 0
            OR len([i FOR i IN longs IF f[i] <> '' AND try_cast(f[i] AS BIGINT) IS NULL]) > 0
            OR len([i FOR i IN ints IF f[i] <> '' AND try_cast(f[i] AS INTEGER) IS NULL]) > 0 THEN 'bad_number'
    END AS reason,
    raw_line
FROM (SELECT *, string_split(raw_line, ',') AS f FROM lines)
WHERE reason IS NOT NULL
