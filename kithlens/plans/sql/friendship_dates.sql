WITH padded AS (
    SELECT *, CASE WHEN regexp_full_match(since_yymmdd, '[0-9]{1,6}') THEN lpad(since_yymmdd, 6, '0') END AS digits
    FROM friendships
),
dated AS (
    SELECT *, try_strptime(CASE WHEN digits >= '70' THEN '19' ELSE '20' END || digits, '%Y%m%d')::DATE AS since_date
    FROM padded
)
SELECT rel_id, since_date, strftime(since_date, '%y%m%d') AS yymmdd FROM dated
