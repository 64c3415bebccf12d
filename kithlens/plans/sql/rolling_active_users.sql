WITH seen AS (
    SELECT DISTINCT by_who, floor(access_time / 1440)::BIGINT AS day
    FROM access_log WHERE by_who IS NOT NULL AND access_time IS NOT NULL
),
ages AS (
    SELECT days_ago, by_who, min(day) - days_ago AS age
    FROM (SELECT DISTINCT day AS days_ago FROM seen) JOIN seen ON day >= days_ago
    GROUP BY days_ago, by_who
)
SELECT days_ago, count(*) FILTER (age < 1) AS active_1, count(*) FILTER (age < 7) AS active_7,
    count(*) FILTER (age < 30) AS active_30, count(*) FILTER (age < 90) AS active_90,
    count(*) FILTER (age >= 90) AS inactive
FROM ages
GROUP BY days_ago
