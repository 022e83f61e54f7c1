-- uses: bronze=stored_bronze, typed, stored_silver
SELECT type AS domain, person_id, event_id, t.day,
    if(s.day IS NULL, 'missing', 'outdated') AS status,
    if(s.day IS NULL, NULL, concat_ws(',',
        if(t.day <> s.day, 'day', NULL),
        if(type IN ('caffeine', 'workout') AND t.ts IS DISTINCT FROM s.ts, 'ts', NULL),
        if(t.time_in_bed_minutes IS DISTINCT FROM s.time_in_bed_minutes,
            'time_in_bed_minutes', NULL),
        if(t.mg IS DISTINCT FROM s.mg, 'mg', NULL),
        if(t.source <> s.source, 'source', NULL),
        if(t.workout_type <> s.workout_type, 'workout_type', NULL),
        if(t.duration_minutes IS DISTINCT FROM s.duration_minutes, 'duration_minutes', NULL),
        if(t.rpe IS DISTINCT FROM s.rpe, 'rpe', NULL),
        if(t.calories IS DISTINCT FROM s.calories, 'calories', NULL),
        if(t.protein_g IS DISTINCT FROM s.protein_g, 'protein_g', NULL),
        if(t.notes <> s.notes, 'notes', NULL)
    )) AS outdated_columns
FROM typed t LEFT JOIN stored_silver s USING (type, person_id, event_id)
WHERE outdated_columns IS DISTINCT FROM ''
