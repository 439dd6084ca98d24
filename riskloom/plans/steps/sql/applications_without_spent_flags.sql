SELECT COLUMNS(
    lambda name: name = 'flag_document_3' OR NOT (name LIKE 'flag_document_%' OR name = 'in_train')
)
FROM all_forms
