WITH seen AS (
    SELECT DISTINCT by_who, floor(access_time / 43200)::BIGINT AS period
    FROM access_log WHERE by_who IS NOT NULL AND access_time IS NOT NULL
),
members AS (SELECT by_who, max(period) AS cohort FROM seen GROUP BY by_who),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY cohort)
SELECT cohort, cohort - period AS periods_later, count(*) AS active_users, cohort_size,
    count(*) / cohort_size AS retention
FROM seen JOIN members USING (by_who) JOIN sizes USING (cohort)
GROUP BY cohort, period, cohort_size
