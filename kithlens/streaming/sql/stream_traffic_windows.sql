SELECT (floor(access_time / 360)::BIGINT - back) * 360 AS window_from, nationality, count(*) AS visits,
    count(*) FILTER (access_type = 'reported') AS reports
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM access_log WHERE access_time IS NOT NULL)
LEFT JOIN profiles ON id = by_who
GROUP BY ALL
