SELECT id, hobby, coalesce(min(h.hobby_type), 'Unknown') AS hobby_type, count(DISTINCT h.hobby_type) AS type_count
FROM profiles LEFT JOIN hobby_list h ON hobby = hobby_name
GROUP BY id, hobby
