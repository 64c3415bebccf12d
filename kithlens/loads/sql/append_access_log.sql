WITH good AS (
    SELECT line_id, file_name,
        try_cast(f[1] AS BIGINT) AS access_id,
        try_cast(f[2] AS BIGINT) AS by_who,
        try_cast(f[3] AS BIGINT) AS what_page,
        nullif(f[4], '') AS access_type,
        try_cast(f[5] AS BIGINT) AS access_time
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM access_lines)
    WHERE len(f) = 5 AND f[1] <> ''
        AND (f[1] = '' OR regexp_full_match(f[1], '-?[0-9]+') AND access_id IS NOT NULL)
        AND (f[2] = '' OR regexp_full_match(f[2], '-?[0-9]+') AND by_who IS NOT NULL)
        AND (f[3] = '' OR regexp_full_match(f[3], '-?[0-9]+') AND what_page IS NOT NULL)
        AND (f[5] = '' OR regexp_full_match(f[5], '-?[0-9]+') AND access_time IS NOT NULL)
)
SELECT access_id, by_who, what_page, access_type, access_time,
    floor(access_time / 43200)::BIGINT AS period, line_id IS NOT NULL AS added
FROM (FROM good UNION ALL BY NAME FROM access_log)
QUALIFY row_number() OVER (PARTITION BY access_id ORDER BY line_id NULLS FIRST) = 1
