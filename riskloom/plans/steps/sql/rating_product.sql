SELECT sk_id_curr, ext_source_1 * ext_source_2 * ext_source_3 AS new_ext_sources_prod FROM forms
