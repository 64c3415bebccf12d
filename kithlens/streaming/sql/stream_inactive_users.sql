SELECT id, name, min(access_time) AS last_access, last_access - clock AS idle_for
FROM profiles JOIN (SELECT *, min(access_time) OVER () AS clock FROM access_log) ON by_who = id
GROUP BY id, name, clock
HAVING idle_for > 129600
