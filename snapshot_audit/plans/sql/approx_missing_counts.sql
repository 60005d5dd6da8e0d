SELECT check_name, CAST(missing_rows AS DOUBLE) AS missing_rows_estimate FROM ({validate_migration})
