-- The data lines of known feeds: why each is bad, or its values by column name.
-- uses: delivered_lines, delivered_fields, feed_columns
WITH needed AS (
    SELECT file_id, kind, list_position(header.fields, column_name) AS column_no
    FROM delivered_files
    JOIN feed_columns USING (feed)
    LEFT JOIN (FROM delivered_lines WHERE file_line = 1) header USING (file_id)
), headers AS (
    SELECT file_id, bool_and(column_no IS NOT NULL) AS complete FROM needed GROUP BY file_id
), shaped AS (
    SELECT
        file_id,
        file_line,
        bool_and(
            value IS NULL OR kind = 'string' OR if(kind = 'bigint', is_whole, is_number)
        ) AS readable,
        map_from_entries(list((column_name, value))) AS v
    FROM delivered_fields JOIN needed USING (file_id, column_no)
    GROUP BY file_id, file_line
)
SELECT
    file_id,
    file_line,
    feed,
    CASE
        WHEN NOT complete THEN 'missing_column'
        WHEN readable IS NULL THEN 'bad_shape'
        WHEN NOT readable THEN 'bad_number'
    END AS reason,
    raw_line,
    v
FROM delivered_lines JOIN headers USING (file_id) LEFT JOIN shaped USING (file_id, file_line)
WHERE file_line > 1
