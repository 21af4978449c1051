SELECT row_id, target_table, column_name, text AS final_value, omitted AS defaulted
FROM import_values
WHERE default_text IS NOT NULL
