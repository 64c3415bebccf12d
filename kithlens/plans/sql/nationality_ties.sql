WITH pairs AS (
    SELECT DISTINCT least(person_a, person_b) AS low_id, greatest(person_a, person_b) AS high_id
    FROM friendships
    WHERE person_a <> person_b
),
ties AS (
    SELECT least(a.nationality, b.nationality) AS nationality_a, greatest(a.nationality, b.nationality) AS nationality_b
    FROM pairs JOIN profiles a ON a.id = low_id JOIN profiles b ON b.id = high_id
    WHERE a.nationality IS NOT NULL AND b.nationality IS NOT NULL
),
ends AS (
    SELECT nationality, count(*)::DOUBLE AS n
    FROM (SELECT unnest([nationality_a, nationality_b]) AS nationality FROM ties) GROUP BY nationality
)
SELECT nationality_a, nationality_b, count(*) AS friend_pairs,
    count(*) / (a.n * b.n / (if(nationality_a = nationality_b, 4, 2) * (SELECT count(*) FROM ties))) AS lift
FROM ties JOIN ends a ON a.nationality = nationality_a JOIN ends b ON b.nationality = nationality_b
GROUP BY nationality_a, nationality_b, a.n, b.n
