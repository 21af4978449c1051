SELECT row_id, target_table, column_name, rule FROM import_failures
