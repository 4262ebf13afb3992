-- uses: training_table, enlarged_training_table
WITH versions AS MATERIALIZED (
    SELECT false AS is_new, * FROM training_table
    UNION ALL BY NAME
    SELECT
        true AS is_new,
        line_no.file AS file_id,
        if(line_no.delivered, line_no.line, NULL) AS file_line,
        * REPLACE (if(line_no.delivered, NULL, line_no.line) AS line_no)
    FROM enlarged_training_table
), cells AS (
    SELECT line_no, name, x, NULL AS word
    FROM (
        SELECT line_no, COLUMNS('^(window_|prob_|pago_|edad_|tot|tiene_)')::DOUBLE FROM versions
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT line_no, name, NULL, word
    FROM versions UNPIVOT INCLUDE NULLS (word FOR name IN (
        genero_cli, estado_civil, tipo_vivienda, segm, region_of, egresos_mes, producto, aplicativo
    ))
), differing AS (
    SELECT line_no, name
    FROM cells
    WHERE line_no IS NOT NULL
    GROUP BY line_no, name
    HAVING count(*) = 2 AND (
        count(x) + count(word) = 1 OR min(word) <> max(word)
        OR max(x) - min(x) > 1e-12 * max(abs(x))
    )
), kinds AS (
    SELECT
        line_no, file_id, file_line, nit_enmascarado, num_oblig_enmascarado, fecha_var_rpta_alt,
        CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(is_new) THEN 'inserted' ELSE 'deleted' END
            AS change_kind
    FROM versions
    GROUP BY ALL
)
SELECT kinds.*, coalesce(names, []) AS changed_columns
FROM kinds LEFT JOIN (
    SELECT line_no, list(name ORDER BY name) AS names FROM differing GROUP BY line_no
) USING (line_no)
WHERE change_kind <> 'updated' OR names IS NOT NULL
