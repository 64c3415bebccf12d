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
final AS (
    SELECT id, name, nationality, country_code, hobby
    FROM (FROM good UNION ALL BY NAME FROM profiles)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC NULLS LAST) = 1
)
SELECT *,
    CASE
        WHEN id NOT IN (SELECT id FROM profiles) THEN 'inserted'
        WHEN id IN (SELECT id FROM (FROM final EXCEPT FROM profiles)) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM final
