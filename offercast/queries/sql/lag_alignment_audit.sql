-- uses: history_lines, label_windows
WITH kept AS (
    SELECT * FROM history_lines
    SEMI JOIN target_obligations USING (nit_enmascarado, num_oblig_enmascarado)
    ANTI JOIN denied_customers USING (nit_enmascarado)
), windows AS (
    SELECT
        table_name,
        nit_enmascarado,
        num_oblig_enmascarado,
        row_number() OVER pair - 3 AS window_idx,
        list(year_month // 100 * 12 + year_month % 100) OVER (pair ROWS 2 PRECEDING) AS covered
    FROM (
        SELECT *, unnest(range(202305, 202313)) AS year_month
        FROM (SELECT DISTINCT table_name, nit_enmascarado, num_oblig_enmascarado FROM kept)
    )
    LEFT JOIN kept USING (table_name, nit_enmascarado, num_oblig_enmascarado, year_month)
    WINDOW pair AS (
        PARTITION BY table_name, nit_enmascarado, num_oblig_enmascarado ORDER BY year_month, line_no
    )
)
SELECT
    table_name,
    fecha_var_rpta_alt,
    count(*) AS n_labels,
    count(*) FILTER (
        fecha_var_rpta_alt % 100 NOT BETWEEN 1 AND 12
        OR covered <> [
            fecha_var_rpta_alt // 100 * 12 + fecha_var_rpta_alt % 100 - n FOR n IN [3, 2, 1]
        ]
    ) AS n_shifted
FROM label_windows JOIN windows USING (nit_enmascarado, num_oblig_enmascarado, window_idx)
GROUP BY table_name, fecha_var_rpta_alt
