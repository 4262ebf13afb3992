-- For tables with rows. Without any, the query still lists all predictors.
-- uses: build_feature_tables
WITH cells AS (
    SELECT dataset, predictor, 'numeric' AS kind, x, (x + 0)::VARCHAR AS shown
    FROM (
        SELECT dataset, COLUMNS('^(prob_|pago_|edad_|tot|tiene_)')::DOUBLE FROM build_feature_tables
    ) UNPIVOT INCLUDE NULLS (x FOR predictor IN (COLUMNS(* EXCLUDE dataset)))
    UNION ALL
    SELECT dataset, predictor, 'categorical', NULL, shown
    FROM build_feature_tables UNPIVOT INCLUDE NULLS (shown FOR predictor IN (
        genero_cli, estado_civil, tipo_vivienda, segm, region_of, egresos_mes, producto, aplicativo
    ))
)
SELECT
    dataset,
    predictor,
    kind,
    count(*) AS n_rows,
    count(*) - count(shown) AS n_null,
    count(DISTINCT shown) AS n_distinct,
    min(x) AS min_value,
    avg(x) AS mean_value,
    max(x) AS max_value
FROM cells
GROUP BY ALL
