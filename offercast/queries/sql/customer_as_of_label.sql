WITH known AS (
    SELECT asked.fecha_var_rpta_alt, snapshot.*
    FROM (SELECT DISTINCT nit_enmascarado, fecha_var_rpta_alt FROM labelled_obligations) asked
    JOIN customer_snapshots snapshot USING (nit_enmascarado)
    WHERE year::HUGEINT * 100 + month < fecha_var_rpta_alt
    QUALIFY row_number() OVER (
        PARTITION BY snapshot.nit_enmascarado, fecha_var_rpta_alt
        ORDER BY year DESC, month DESC, ingestion_day DESC, line_no
    ) = 1
)
SELECT
    offer.line_no,
    nit_enmascarado,
    fecha_var_rpta_alt,
    known.line_no AS snapshot_line_no,
    genero_cli,
    nullif(edad_cli, 'NaN'::DOUBLE) AS edad_cli,
    estado_civil,
    tipo_vivienda,
    nullif(num_hijos, 'NaN'::DOUBLE) AS num_hijos,
    nullif(personas_dependientes, 'NaN'::DOUBLE) AS personas_dependientes,
    nullif(total_ing, 'NaN'::DOUBLE) AS total_ing,
    nullif(tot_activos, 'NaN'::DOUBLE) AS tot_activos,
    nullif(tot_pasivos, 'NaN'::DOUBLE) AS tot_pasivos,
    segm,
    region_of,
    nullif(egresos_mes, 'NaN'::DOUBLE) AS egresos_mes,
    nullif(tot_patrimonio, 'NaN'::DOUBLE) AS tot_patrimonio
FROM labelled_obligations offer LEFT JOIN known USING (nit_enmascarado, fecha_var_rpta_alt)
