SELECT nationality, count(*) AS user_count FROM profiles GROUP BY nationality
