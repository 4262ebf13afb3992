-- uses: build_feature_tables
WITH numbers AS (
    SELECT dataset, predictor, x
    FROM (
        SELECT dataset, COLUMNS('^(prob_|pago_|edad_|tot|tiene_)')::DOUBLE FROM build_feature_tables
    ) UNPIVOT INCLUDE NULLS (x FOR predictor IN (COLUMNS(* EXCLUDE dataset)))
), positions AS (
    SELECT predictor, xs, (len(xs) - 1) * unnest(range(1, 10)) AS tenths
    FROM (
        SELECT predictor, list(x ORDER BY x) AS xs
        FROM numbers
        WHERE dataset = 'training' AND x IS NOT NULL
        GROUP BY predictor
    )
), deciles AS (
    SELECT predictor, list(below + (above - below) * (tenths % 10 / 10)) AS edges
    FROM (
        SELECT *, xs[tenths // 10 + 1] AS below, xs[(tenths + 9) // 10 + 1] AS above FROM positions
    )
    GROUP BY predictor
), binned AS (
    SELECT
        dataset,
        predictor,
        if(x IS NULL, NULL, coalesce(len([e FOR e IN edges IF e < x]), 0))::VARCHAR AS bin
    FROM numbers LEFT JOIN deciles USING (predictor)
    UNION ALL
    SELECT dataset, predictor, bin
    FROM build_feature_tables UNPIVOT INCLUDE NULLS (bin FOR predictor IN (
        genero_cli, estado_civil, tipo_vivienda, segm, region_of, egresos_mes, producto, aplicativo
    ))
), counts AS (
    SELECT
        predictor,
        count(*) FILTER (dataset = 'training') AS n_before,
        count(*) FILTER (dataset = 'scoring') AS n_after
    FROM binned
    GROUP BY predictor, bin
), shares AS (
    SELECT
        predictor,
        greatest(n_before / sum(n_before) OVER (PARTITION BY predictor), 1e-6) AS p,
        greatest(n_after / sum(n_after) OVER (PARTITION BY predictor), 1e-6) AS q
    FROM counts
)
SELECT predictor, count(*) AS n_bins, sum((q - p) * ln(q / p)) AS stability_index
FROM shares
GROUP BY predictor
