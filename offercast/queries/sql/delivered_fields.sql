-- Every field of the lines that have their header's shape, with what it can be read as.
-- uses: delivered_lines, null_spellings
SELECT
    * EXCLUDE (field),
    if(field IN (FROM null_spellings), NULL, field) AS value,
    regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL AS is_whole,
    regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false) AS is_number
FROM (
    SELECT
        line.file_id,
        line.feed,
        line.file_line,
        generate_subscripts(line.fields, 1) AS column_no,
        unnest(header.fields) AS column_name,
        unnest(line.fields) AS field
    FROM delivered_lines line
    JOIN delivered_lines header ON header.file_id = line.file_id AND header.file_line = 1
    WHERE line.file_line > 1 AND len(line.fields) = len(header.fields)
)
