WITH facts AS (
    SELECT nationality, access_type, floor(access_time / 129600)::BIGINT AS period, by_who
    FROM access_log LEFT JOIN profiles ON id = by_who
)
SELECT grouping(nationality, access_type, period)::INTEGER AS rolled_up, nationality, access_type, period,
    count(*) AS visits, count(DISTINCT by_who) AS visitors
FROM facts
GROUP BY CUBE (nationality, access_type, period)
HAVING count(*) > 0
