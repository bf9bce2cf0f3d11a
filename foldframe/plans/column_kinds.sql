-- How each stacked applicant column is treated, from its declared type.
SELECT column_name,
       CASE WHEN data_type = 'VARCHAR' THEN 'categorical' WHEN data_type = 'BOOLEAN' THEN 'boolean' ELSE 'numeric' END AS kind,
       column_name = 'TARGET' AS is_label,
       CAST(ordinal_position AS BIGINT) AS position
FROM information_schema.columns
WHERE table_name = 'application_train'
