SELECT count(what_page) AS total, count(DISTINCT what_page) AS n,
    total / nullif(n, 0) AS mean, total // nullif(n, 0) AS mean_truncated
FROM access_log
