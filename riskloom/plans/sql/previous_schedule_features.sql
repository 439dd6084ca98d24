SELECT sk_id_curr,
    min(days_first_drawing)::DOUBLE AS days_first_drawing_min,
    max(days_first_drawing)::DOUBLE AS days_first_drawing_max,
    avg(days_first_drawing) AS days_first_drawing_mean,
    min(days_first_due)::DOUBLE AS days_first_due_min,
    max(days_first_due)::DOUBLE AS days_first_due_max,
    avg(days_first_due) AS days_first_due_mean,
    min(days_last_due_1st_version)::DOUBLE AS days_last_due_1st_version_min,
    max(days_last_due_1st_version)::DOUBLE AS days_last_due_1st_version_max,
    avg(days_last_due_1st_version) AS days_last_due_1st_version_mean,
    min(days_last_due)::DOUBLE AS days_last_due_min,
    max(days_last_due)::DOUBLE AS days_last_due_max,
    avg(days_last_due) AS days_last_due_mean,
    min(days_termination)::DOUBLE AS days_termination_min,
    max(days_termination)::DOUBLE AS days_termination_max,
    avg(days_termination) AS days_termination_mean,
    sum(placeholders)::BIGINT AS sentinel_count
FROM (
    SELECT sk_id_curr, if(
        isnan(COLUMNS('^days_(first|last|termination)')), NULL,
        nullif(COLUMNS('^days_(first|last|termination)'), 365243)
    ),
        len([day FOR day IN all_days IF day = 365243]) AS placeholders
    FROM (
        SELECT *, [*COLUMNS('^days_(first|last|termination)')] AS all_days FROM previous_application
    )
)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
