-- uses: latest_lines, load_customer_files
SELECT nit_enmascarado, file_id, * EXCLUDE (nit_enmascarado, file_id, file_line, line_no)
FROM (FROM latest_lines UNION ALL BY NAME FROM load_customer_files)
WHERE COLUMNS(['nit_enmascarado', 'year', 'month', 'ingestion_day']) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY nit_enmascarado
    ORDER BY year DESC, month DESC, ingestion_day DESC, file_id NULLS FIRST, file_line
) = 1
