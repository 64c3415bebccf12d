WITH audience AS (SELECT DISTINCT what_page, by_who FROM access_log)
SELECT a.what_page,
    (row_number() OVER (PARTITION BY a.what_page ORDER BY count(*) DESC, b.what_page))::INTEGER AS place,
    b.what_page AS other_page, count(*) AS shared_visitors
FROM audience a JOIN audience b ON a.by_who = b.by_who AND a.what_page <> b.what_page
GROUP BY a.what_page, b.what_page
HAVING count(*) >= 3
QUALIFY place <= 10
