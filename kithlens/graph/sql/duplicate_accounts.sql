WITH RECURSIVE links AS (
    SELECT person_a AS id, person_b AS friend FROM friendships WHERE person_a <> person_b
    UNION
    SELECT person_b, person_a FROM friendships WHERE person_a <> person_b
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS friends FROM links QUALIFY friends >= 5),
alike AS (
    SELECT a.id, b.id AS other
    FROM sized a JOIN sized b ON a.friend = b.friend AND a.id <> b.id
    GROUP BY a.id, b.id, a.friends, b.friends
    HAVING count(*) / (a.friends + b.friends - count(*)) >= 0.5
),
linked AS (
    SELECT id, other FROM alike
    UNION
    SELECT linked.id, alike.other FROM linked JOIN alike ON alike.id = linked.other
),
members AS (SELECT id, min(other) AS main_account, count(*) AS accounts FROM linked GROUP BY id)
SELECT members.id, own.name, main_account, accounts, coalesce(own.name = main.name, false) AS same_name
FROM members LEFT JOIN profiles own ON own.id = members.id LEFT JOIN profiles main ON main.id = main_account
