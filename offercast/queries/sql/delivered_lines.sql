-- Every non-empty line of every file. `fields` is null if the quoting is malformed.
WITH lines AS (
    SELECT file_id, feed, generate_subscripts(parts, 1) AS file_line, unnest(parts) AS raw_line
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM delivered_files)
)
SELECT
    *,
    if(
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+'),
        [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ],
        NULL
    ) AS fields
FROM lines
WHERE raw_line <> ''
