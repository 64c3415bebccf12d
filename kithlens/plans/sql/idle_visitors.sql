SELECT by_who, min(access_time) AS last_access FROM access_log GROUP BY by_who HAVING last_access > 129600
