-- uses: judged_lines
SELECT
    file_id,
    file_line,
    v['nit_enmascarado']::BIGINT AS nit_enmascarado,
    v['year']::BIGINT AS year,
    v['month']::BIGINT AS month,
    v['ingestion_day']::BIGINT AS ingestion_day,
    v['genero_cli'] AS genero_cli,
    v['edad_cli']::DOUBLE AS edad_cli,
    v['estado_civil'] AS estado_civil,
    v['tipo_vivienda'] AS tipo_vivienda,
    v['num_hijos']::DOUBLE AS num_hijos,
    v['personas_dependientes']::DOUBLE AS personas_dependientes,
    v['total_ing']::DOUBLE AS total_ing,
    v['tot_activos']::DOUBLE AS tot_activos,
    v['tot_pasivos']::DOUBLE AS tot_pasivos,
    v['segm'] AS segm,
    v['region_of'] AS region_of,
    v['egresos_mes']::DOUBLE AS egresos_mes,
    v['tot_patrimonio']::DOUBLE AS tot_patrimonio
FROM judged_lines
WHERE feed = 'customer_snapshots' AND reason IS NULL
