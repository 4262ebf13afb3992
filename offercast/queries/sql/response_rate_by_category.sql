-- uses: training_table
SELECT
    predictor,
    category,
    count(*) AS n_rows,
    count(*) FILTER (var_rpta_alt = 1) AS n_accepted,
    n_accepted / n_rows AS accept_rate
FROM training_table UNPIVOT INCLUDE NULLS (category FOR predictor IN (
    genero_cli, estado_civil, tipo_vivienda, segm, region_of, egresos_mes, producto, aplicativo
))
WHERE var_rpta_alt IN (0, 1)
GROUP BY predictor, category
