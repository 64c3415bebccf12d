SELECT by_who, count(DISTINCT what_page) AS n FROM access_log GROUP BY by_who
