SELECT by_who, min(access_time) AS min_value FROM access_log GROUP BY by_who
