SELECT v.access_id, v.by_who, v.what_page, r.access_id AS reply_id, v.access_time - r.access_time AS delay
FROM access_log v JOIN access_log r ON r.by_who = v.what_page AND r.what_page = v.by_who
WHERE v.by_who <> v.what_page AND delay BETWEEN 1 AND 60
QUALIFY row_number() OVER (PARTITION BY v.access_id ORDER BY delay, reply_id) = 1
