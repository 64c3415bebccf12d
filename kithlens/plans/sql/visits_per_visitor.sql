SELECT by_who, count(*) AS n FROM access_log GROUP BY by_who
