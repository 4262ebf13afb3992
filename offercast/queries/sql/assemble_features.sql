-- uses: build_feature_tables
WITH used AS (
    SELECT * FROM build_feature_tables WHERE dataset = 'scoring' OR var_rpta_alt IN (0, 1)
), cells AS (
    SELECT dataset, nit_enmascarado, num_oblig_enmascarado, predictor, x, NULL AS word
    FROM (
        SELECT
            dataset, nit_enmascarado, num_oblig_enmascarado,
            COLUMNS('^(prob_|pago_|edad_|tot|tiene_)')::DOUBLE
        FROM used
    ) UNPIVOT INCLUDE NULLS (x FOR predictor IN (COLUMNS('^(prob_|pago_|edad_|tot|tiene_)')))
    UNION ALL
    SELECT dataset, nit_enmascarado, num_oblig_enmascarado, predictor, NULL, word
    FROM used UNPIVOT INCLUDE NULLS (word FOR predictor IN (
        genero_cli, estado_civil, tipo_vivienda, segm, region_of, egresos_mes, producto, aplicativo
    ))
), modes AS (
    SELECT predictor, x, word
    FROM cells
    WHERE dataset = 'training' AND (x IS NOT NULL OR word IS NOT NULL)
    GROUP BY predictor, x, word
    QUALIFY row_number() OVER (PARTITION BY predictor ORDER BY count(*) DESC, x, word) = 1
), filled AS (
    SELECT c.* REPLACE (coalesce(c.x, m.x) AS x, coalesce(c.word, m.word) AS word)
    FROM cells c JOIN modes m USING (predictor)
), learned AS (
    SELECT predictor, word AS slot, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM filled
    WHERE dataset = 'training'
    GROUP BY predictor, word
), elements AS (
    SELECT
        nit_enmascarado, num_oblig_enmascarado, predictor, slot,
        coalesce(list_position([
            'genero_cli', 'estado_civil', 'tipo_vivienda', 'segm',
            'region_of', 'egresos_mes', 'producto', 'aplicativo'
        ], predictor), 0) AS block,
        coalesce((x - mean) / spread, (word = slot)::DOUBLE) AS element
    FROM filled JOIN learned USING (predictor)
    WHERE dataset = 'scoring'
    UNION ALL
    SELECT nit_enmascarado, num_oblig_enmascarado, predictor, NULL, 9, ln(1 + if(x > -1, x, 0))
    FROM filled
    WHERE dataset = 'scoring' AND regexp_matches(predictor, '^(pago_|tot)')
)
SELECT
    nit_enmascarado,
    num_oblig_enmascarado,
    list(element ORDER BY block, predictor, slot) AS features
FROM elements
GROUP BY nit_enmascarado, num_oblig_enmascarado
