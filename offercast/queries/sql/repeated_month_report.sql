-- uses: history_lines
SELECT
    table_name,
    nit_enmascarado,
    num_oblig_enmascarado,
    year_month,
    count(*) AS n_lines,
    count(DISTINCT content) AS n_versions,
    min(line_no) AS first_line_no,
    max(line_no) AS last_line_no
FROM history_lines
GROUP BY ALL
HAVING n_lines > 1
