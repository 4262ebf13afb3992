-- uses: training_table
WITH known AS (
    SELECT * FROM training_table WHERE var_rpta_alt IN (0, 1)
), cells AS (
    SELECT predictor, x, NULL AS word
    FROM (SELECT COLUMNS('^(prob_|pago_|edad_|tot|tiene_)')::DOUBLE FROM known)
    UNPIVOT INCLUDE NULLS (x FOR predictor IN (COLUMNS(*)))
    UNION ALL
    SELECT predictor, NULL, word
    FROM known UNPIVOT INCLUDE NULLS (word FOR predictor IN (
        genero_cli, estado_civil, tipo_vivienda, segm, region_of, egresos_mes, producto, aplicativo
    ))
), modes AS (
    SELECT predictor, x AS fill_number, word AS fill_text
    FROM cells
    WHERE x IS NOT NULL OR word IS NOT NULL
    GROUP BY predictor, x, word
    QUALIFY row_number() OVER (PARTITION BY predictor ORDER BY count(*) DESC, x, word) = 1
), gaps AS (
    SELECT predictor, count(*) FILTER (x IS NULL AND word IS NULL) AS n_imputed
    FROM cells
    GROUP BY predictor
), filled AS (
    SELECT predictor, coalesce(x, fill_number) AS x, coalesce(word, fill_text) AS category
    FROM cells JOIN modes USING (predictor)
), slots AS (
    SELECT
        coalesce(list_position([
            'genero_cli', 'estado_civil', 'tipo_vivienda', 'segm',
            'region_of', 'egresos_mes', 'producto', 'aplicativo'
        ], predictor), 0) AS place,
        predictor,
        category,
        nullif(count(category), 0) AS n_rows,
        avg(x) AS mean_value,
        if(min(x) = max(x), 1, stddev_pop(x)) AS scale_value
    FROM filled
    GROUP BY predictor, category
    UNION ALL BY NAME
    SELECT 9 AS place, predictor FROM modes WHERE regexp_matches(predictor, '^(pago_|tot)')
)
SELECT
    row_number() OVER (ORDER BY place, predictor, category) - 1 AS slot_no,
    CASE place WHEN 0 THEN 'scaled' WHEN 9 THEN 'log' ELSE 'one_hot' END AS block,
    predictor, category, n_rows, fill_text, fill_number, n_imputed, mean_value, scale_value
FROM slots JOIN modes USING (predictor) JOIN gaps USING (predictor)
