WITH marked AS (
    SELECT *, coalesce(lag(access_time) OVER oldest_first - access_time > 30, true) AS opens
    FROM access_log
    WHERE by_who IS NOT NULL AND access_time IS NOT NULL
    WINDOW oldest_first AS (PARTITION BY by_who ORDER BY access_time DESC, access_id)
),
numbered AS (
    SELECT *, (count_if(opens) OVER (PARTITION BY by_who ORDER BY access_time DESC))::BIGINT AS session_no
    FROM marked
)
SELECT by_who, session_no, max(access_time) AS start_time, min(access_time) AS end_time, count(*) AS visits,
    count(DISTINCT what_page) AS distinct_pages, max(what_page) FILTER (opens) AS entry_page
FROM numbered
GROUP BY by_who, session_no
