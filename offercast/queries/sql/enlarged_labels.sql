-- uses: delivered_labels
SELECT * EXCLUDE (file_id, file_line)
    REPLACE (row_number() OVER (ORDER BY line_no NULLS LAST, file_id, file_line) AS line_no)
FROM (FROM labelled_obligations UNION ALL BY NAME FROM delivered_labels)
WHERE COLUMNS('_enmascarado$|^fecha_') IS NOT NULL
