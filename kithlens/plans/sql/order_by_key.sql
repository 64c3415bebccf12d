SELECT id, name,
    row_number() OVER (ORDER BY id) AS number_position,
    row_number() OVER (ORDER BY id::TEXT) AS text_position,
    row_number() OVER (ORDER BY name NULLS FIRST, id) AS name_position
FROM profiles
