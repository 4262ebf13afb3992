-- For a table with rows. Without any, the query still lists all thirteen attributes.
-- uses: attribute_values
WITH modes AS (
    SELECT column_name, word AS mode_text, x AS mode_number, count(*) AS n
    FROM attribute_values
    WHERE word IS NOT NULL OR x IS NOT NULL
    GROUP BY column_name, word, x
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, word, x) = 1
)
SELECT
    column_name,
    count(word) + count(x) AS n_filled,
    count(*) - count(word) - count(x) AS n_null,
    mode_text,
    mode_number,
    coalesce(n, 0) AS mode_count,
    avg(x) AS mean_value
FROM attribute_values LEFT JOIN modes USING (column_name)
GROUP BY ALL
