-- uses: attribute_values
WITH learned AS (
    SELECT column_name, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM attribute_values
    WHERE is_fit
    GROUP BY column_name
), scaled AS (
    SELECT line_no, is_fit, column_name, (x - mean) / deviation AS x
    FROM attribute_values LEFT JOIN learned USING (column_name)
)
SELECT
    line_no,
    is_fit,
    max(x) FILTER (column_name = 'edad_cli') AS edad_cli,
    max(x) FILTER (column_name = 'num_hijos') AS num_hijos,
    max(x) FILTER (column_name = 'personas_dependientes') AS personas_dependientes,
    max(x) FILTER (column_name = 'total_ing') AS total_ing,
    max(x) FILTER (column_name = 'tot_activos') AS tot_activos,
    max(x) FILTER (column_name = 'tot_pasivos') AS tot_pasivos,
    max(x) FILTER (column_name = 'egresos_mes') AS egresos_mes,
    max(x) FILTER (column_name = 'tot_patrimonio') AS tot_patrimonio
FROM scaled
GROUP BY ALL
