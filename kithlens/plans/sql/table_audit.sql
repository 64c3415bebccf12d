WITH of_profiles AS (
    SELECT 'profiles' AS table_name, count(*) AS total_rows,
        count(*) FILTER (name IS NULL OR nationality IS NULL OR country_code IS NULL OR hobby IS NULL) AS null_field,
        count(*) FILTER (country_code NOT BETWEEN 1 AND 50) AS bad_country_code,
        count(nationality) FILTER (nationality NOT IN (SELECT nationality FROM nationality_list))
            AS unknown_nationality,
        count(hobby) FILTER (hobby NOT IN (SELECT hobby_name FROM hobby_list)) AS unknown_hobby
    FROM profiles
),
of_friendships AS (
    SELECT 'friendships' AS table_name, count(*) AS total_rows,
        count(*) FILTER (person_a IS NULL OR person_b IS NULL OR since_yymmdd IS NULL OR description IS NULL)
            AS null_field,
        count(*) FILTER (person_a = person_b) AS self_reference,
        count(*) FILTER (
            person_a IS NOT NULL AND person_a NOT IN (SELECT id FROM profiles)
            OR person_b IS NOT NULL AND person_b NOT IN (SELECT id FROM profiles)
        ) AS unknown_person,
        count(*) FILTER (nth > 1 AND person_a IS NOT NULL AND person_b IS NOT NULL) AS repeated_pair
    FROM (SELECT *, row_number() OVER (PARTITION BY list_sort([person_a, person_b])) AS nth FROM friendships)
),
of_access_log AS (
    SELECT 'access_log' AS table_name, count(*) AS total_rows,
        count(*) FILTER (by_who IS NULL OR what_page IS NULL OR access_type IS NULL OR access_time IS NULL)
            AS null_field,
        count(*) FILTER (by_who = what_page) AS self_reference,
        count(*) FILTER (
            by_who IS NOT NULL AND by_who NOT IN (SELECT id FROM profiles)
            OR what_page IS NOT NULL AND what_page NOT IN (SELECT id FROM profiles)
        ) AS unknown_person,
        count(*) - count(DISTINCT access_id) AS repeated_id,
        count(*) FILTER (access_time NOT BETWEEN 1 AND 1000000) AS bad_time
    FROM access_log
)
SELECT table_name, check_name, failed_rows, total_rows
FROM (
    UNPIVOT (FROM of_profiles UNION ALL BY NAME FROM of_friendships UNION ALL BY NAME FROM of_access_log)
    ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE failed_rows
)
