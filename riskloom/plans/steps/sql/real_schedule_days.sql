SELECT sk_id_prev, if(
    isnan(COLUMNS('^days_(first|last|termination)')), NULL,
    nullif(COLUMNS('^days_(first|last|termination)'), 365243)
)
FROM previous_application
