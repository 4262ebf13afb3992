-- uses: attribute_values
WITH modes AS (
    SELECT column_name, word, x
    FROM attribute_values
    WHERE is_fit AND (word IS NOT NULL OR x IS NOT NULL)
    GROUP BY column_name, word, x
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, word, x) = 1
), filled AS (
    SELECT line_no, is_fit, column_name, coalesce(v.word, m.word) AS word, coalesce(v.x, m.x) AS x
    FROM attribute_values v JOIN modes m USING (column_name)
)
SELECT
    line_no,
    is_fit,
    max(word) FILTER (column_name = 'genero_cli') AS genero_cli,
    max(x) FILTER (column_name = 'edad_cli') AS edad_cli,
    max(word) FILTER (column_name = 'estado_civil') AS estado_civil,
    max(word) FILTER (column_name = 'tipo_vivienda') AS tipo_vivienda,
    max(x) FILTER (column_name = 'num_hijos') AS num_hijos,
    max(x) FILTER (column_name = 'personas_dependientes') AS personas_dependientes,
    max(x) FILTER (column_name = 'total_ing') AS total_ing,
    max(x) FILTER (column_name = 'tot_activos') AS tot_activos,
    max(x) FILTER (column_name = 'tot_pasivos') AS tot_pasivos,
    max(word) FILTER (column_name = 'segm') AS segm,
    max(word) FILTER (column_name = 'region_of') AS region_of,
    max(x) FILTER (column_name = 'egresos_mes') AS egresos_mes,
    max(x) FILTER (column_name = 'tot_patrimonio') AS tot_patrimonio
FROM filled
GROUP BY ALL
