WITH RECURSIVE links AS (
    SELECT person_a AS id, person_b AS friend FROM friendships WHERE person_a <> person_b
    UNION
    SELECT person_b, person_a FROM friendships WHERE person_a <> person_b
),
labels (id, component) USING KEY (id) AS (
    SELECT id, id FROM (SELECT id FROM profiles UNION SELECT id FROM links)
    UNION ALL
    SELECT friend, min(labels.component)
    FROM labels JOIN links USING (id) JOIN recurring.labels known ON known.id = friend
    WHERE labels.component < known.component
    GROUP BY friend
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
