-- uses: old_gold=gold_daily_features, bronze=stored_bronze, typed, stored_silver
-- uses: events=upserted, new_gold=features
WITH touched AS (
    SELECT person_id, day FROM typed
    UNION
    SELECT person_id, day FROM stored_silver SEMI JOIN typed USING (type, person_id, event_id)
)
SELECT person_id, day,
    CASE
        WHEN o.workouts IS NULL THEN 'insert' WHEN n.workouts IS NULL THEN 'delete' ELSE 'update'
    END AS action,
    n.* EXCLUDE (person_id, day)
FROM touched
LEFT JOIN new_gold n USING (person_id, day)
LEFT JOIN old_gold o USING (person_id, day)
