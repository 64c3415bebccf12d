WITH good AS (
    SELECT line_id, file_name,
        try_cast(f[1] AS BIGINT) AS id,
        nullif(f[2], '') AS name,
        nullif(f[3], '') AS nationality,
        try_cast(f[4] AS INTEGER) AS country_code,
        nullif(f[5], '') AS hobby
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM profile_lines)
    WHERE len(f) = 5 AND f[1] <> ''
        AND (f[1] = '' OR regexp_full_match(f[1], '-?[0-9]+') AND id IS NOT NULL)
        AND (f[4] = '' OR regexp_full_match(f[4], '-?[0-9]+') AND country_code IS NOT NULL)
),
entries AS (
    SELECT *, [name, nationality, country_code::TEXT, hobby] AS stated
    FROM (FROM good UNION ALL BY NAME FROM profiles)
),
changed AS (
    FROM entries QUALIFY stated IS DISTINCT FROM lag(stated) OVER (PARTITION BY id ORDER BY line_id NULLS FIRST)
)
SELECT id, row_number() OVER in_order AS version, name, nationality, country_code, hobby,
    line_id AS from_line, lead(line_id) OVER in_order AS to_line
FROM changed
WINDOW in_order AS (PARTITION BY id ORDER BY line_id NULLS FIRST)
