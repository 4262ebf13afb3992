-- uses: load_customer_files
SELECT * EXCLUDE (file_id, file_line)
    REPLACE (row_number() OVER (ORDER BY line_no NULLS LAST, file_id, file_line) AS line_no)
FROM (FROM customer_snapshots UNION ALL BY NAME FROM load_customer_files)
WHERE COLUMNS(['year', 'month', 'ingestion_day']) IS NOT NULL
