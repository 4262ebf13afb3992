-- uses: latest_lines
SELECT
    nit_enmascarado,
    coalesce(genero_cli, (
        SELECT genero_cli FROM latest_lines WHERE genero_cli IS NOT NULL
        GROUP BY genero_cli ORDER BY count(*) DESC, genero_cli LIMIT 1
    )) AS genero_cli,
    if(edad_cli BETWEEN 18 AND 90, edad_cli, (SELECT avg(edad_cli) FROM latest_lines)) AS edad_cli,
    coalesce(civil.clean_value, estado_civil) AS estado_civil,
    coalesce(housing.clean_value, tipo_vivienda, 'DESCONOCIDO') AS tipo_vivienda,
    total_ing,
    tot_activos,
    segm,
    coalesce(office.clean_value, region_of) AS region_of,
    egresos_mes,
    tot_patrimonio,
    if(num_hijos > 0, 1, 0)::BIGINT AS tiene_hijos,
    if(personas_dependientes > 0, 1, 0)::BIGINT AS tiene_dependientes,
    if(tot_pasivos > 0, 1, 0)::BIGINT AS tiene_pasivos
FROM latest_lines
LEFT JOIN recode_rules civil
    ON civil.column_name = 'estado_civil' AND civil.raw_value = estado_civil
LEFT JOIN recode_rules housing
    ON housing.column_name = 'tipo_vivienda'
    AND housing.raw_value = coalesce(tipo_vivienda, 'DESCONOCIDO')
LEFT JOIN recode_rules office ON office.column_name = 'region_of' AND office.raw_value = region_of
