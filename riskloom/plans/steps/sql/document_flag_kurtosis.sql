SELECT sk_id_curr,
    CASE
        WHEN list_count([*COLUMNS('flag_document_')]) >= 4
        THEN coalesce(list_kurtosis([*COLUMNS('flag_document_')]), 0)
    END AS new_doc_ind_kurt
FROM forms
