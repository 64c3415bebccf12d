WITH links AS (
    SELECT person_a AS id, person_b AS friend FROM friendships WHERE person_a <> person_b
    UNION
    SELECT person_b, person_a FROM friendships WHERE person_a <> person_b
),
degrees AS (SELECT id, count(*) AS friends FROM links GROUP BY id)
SELECT own.id, own.friends, avg(theirs.friends) AS friends_mean,
    count(*) FILTER (theirs.friends > own.friends) AS better_connected,
    own.friends * own.friends > sum(theirs.friends) AS is_popular
FROM links JOIN degrees own ON own.id = links.id JOIN degrees theirs ON theirs.id = links.friend
GROUP BY own.id, own.friends
