WITH counts AS (SELECT what_page, count(*) AS visits FROM access_log WHERE what_page IS NOT NULL GROUP BY what_page)
SELECT * FROM counts WHERE visits > (SELECT avg(visits) FROM counts)
