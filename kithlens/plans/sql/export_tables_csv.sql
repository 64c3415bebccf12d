WITH lines AS (
    SELECT 'profiles' AS table_name,
        concat(id, ',', name, ',', nationality, ',', country_code, ',', hobby) AS raw_line
    FROM profiles
    UNION ALL
    SELECT 'friendships', concat(rel_id, ',', person_a, ',', person_b, ',', since_yymmdd, ',', description)
    FROM friendships
    UNION ALL
    SELECT 'access_log', concat(access_id, ',', by_who, ',', what_page, ',', access_type, ',', access_time)
    FROM access_log
)
SELECT * FROM lines WHERE len(string_split(raw_line, ',')) = 5 AND NOT regexp_matches(raw_line, '[\r\n]')
