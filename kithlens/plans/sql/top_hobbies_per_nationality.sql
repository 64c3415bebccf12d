SELECT nationality,
    (row_number() OVER (PARTITION BY nationality ORDER BY count(*) DESC, hobby))::INTEGER AS place,
    hobby, count(*) AS user_count, count(*) / sum(count(*)) OVER (PARTITION BY nationality) AS user_share
FROM profiles
WHERE nationality IS NOT NULL AND hobby IS NOT NULL
GROUP BY nationality, hobby
QUALIFY place <= 10
