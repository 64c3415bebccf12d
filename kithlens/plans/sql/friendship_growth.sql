WITH padded AS (
    SELECT *, CASE WHEN regexp_full_match(since_yymmdd, '[0-9]{1,6}') THEN lpad(since_yymmdd, 6, '0') END AS digits
    FROM friendships
),
dated AS (
    SELECT *, try_strptime(CASE WHEN digits >= '70' THEN '19' ELSE '20' END || digits, '%Y%m%d')::DATE AS since_date
    FROM padded
),
pairs AS (
    SELECT least(person_a, person_b) AS low_id, greatest(person_a, person_b) AS high_id,
        date_trunc('month', min(since_date))::DATE AS month_start
    FROM dated WHERE person_a <> person_b AND since_date IS NOT NULL
    GROUP BY ALL
),
people AS (
    SELECT id, min(month_start) AS month_start
    FROM (SELECT unnest([low_id, high_id]) AS id, month_start FROM pairs) GROUP BY id
)
SELECT month_start,
    (SELECT count(*) FROM pairs p WHERE p.month_start = m.month_start) AS new_pairs,
    (SELECT count(*) FROM people p WHERE p.month_start = m.month_start) AS new_people,
    total_pairs, total_people, 2 * total_pairs / total_people AS mean_friends
FROM (SELECT DISTINCT month_start FROM pairs) m,
    LATERAL (SELECT count(*) AS total_pairs FROM pairs p WHERE p.month_start <= m.month_start),
    LATERAL (SELECT count(*) AS total_people FROM people p WHERE p.month_start <= m.month_start)
