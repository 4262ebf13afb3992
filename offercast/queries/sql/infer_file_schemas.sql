-- uses: delivered_lines, delivered_fields
SELECT
    file_id,
    column_no,
    header.feed,
    header.column_name,
    CASE
        WHEN count(file_line) = 0 OR bool_or(value IS NOT NULL AND NOT is_number) THEN 'string'
        WHEN bool_and(is_whole) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(value) AS n_filled,
    count(file_line) - count(value) AS n_null
FROM (
    SELECT file_id, feed, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM delivered_lines
    WHERE file_line = 1
) header
LEFT JOIN delivered_fields USING (file_id, column_no)
GROUP BY ALL
