WITH absences AS (
    SELECT by_who, lead(access_time) OVER (PARTITION BY by_who ORDER BY access_time) AS left_at,
        access_time AS returned_at
    FROM access_log
    WHERE by_who IS NOT NULL AND access_time IS NOT NULL
    QUALIFY left_at - returned_at > 129600
)
SELECT *, (
    SELECT count(DISTINCT guest.by_who) FROM access_log guest
    WHERE guest.what_page = a.by_who AND guest.by_who <> a.by_who
        AND guest.access_time > a.returned_at AND guest.access_time < a.left_at
) AS visitors_while_away
FROM absences a
