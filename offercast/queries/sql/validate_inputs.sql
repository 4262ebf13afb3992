-- Each row is reduced to its content, its key, its date and two flags, alike for all tables.
WITH described (table_name, content, key, y, m, d, null_id, bad_value) AS (
    SELECT
        'target_obligations', to_json(t), to_json(t),
        fecha_var_rpta_alt // 100, fecha_var_rpta_alt % 100, 1, false, false
    FROM target_obligations t
    UNION ALL
    SELECT
        'customer_snapshots',
        json_array(genero_cli, estado_civil, tipo_vivienda, segm, region_of, [
            nullif(x + 0, 'NaN'::DOUBLE) FOR x IN [
                edad_cli, num_hijos, personas_dependientes, total_ing,
                tot_activos, tot_pasivos, egresos_mes, tot_patrimonio
            ]
        ]),
        json_array(nit_enmascarado, year, month, ingestion_day),
        year, month, ingestion_day, nit_enmascarado IS NULL,
        nullif(edad_cli, 'NaN'::DOUBLE) NOT BETWEEN 18 AND 90
    FROM customer_snapshots
    UNION ALL
    SELECT
        'score_history', to_json(ps),
        json_array(nit_enmascarado, num_oblig_enmascarado, fecha_corte),
        fecha_corte // 100, fecha_corte % 100, 1,
        nit_enmascarado IS NULL OR num_oblig_enmascarado IS NULL,
        list_min(ps) < 0 OR list_max(ps) > 1
    FROM (
        SELECT *, [
            nullif(x + 0, 'NaN'::DOUBLE)
            FOR x IN [prob_propension, prob_alrt_temprana, prob_auto_cura]
        ] AS ps
        FROM score_history
    )
    UNION ALL
    SELECT
        'payment_history', json_array(fecha_corte, nullif(pago_total + 0, 'NaN'::DOUBLE)),
        json_array(nit_enmascarado, num_oblig_enmascarado, fecha_corte // 100),
        fecha_corte // 10000, fecha_corte // 100 % 100, fecha_corte % 100,
        nit_enmascarado IS NULL OR num_oblig_enmascarado IS NULL, pago_total < 0
    FROM payment_history
    UNION ALL
    SELECT
        'labelled_obligations', json_array(var_rpta_alt, producto, aplicativo),
        json_array(
            nit_enmascarado, num_oblig_orig_enmascarado, num_oblig_enmascarado, fecha_var_rpta_alt
        ),
        fecha_var_rpta_alt // 100, fecha_var_rpta_alt % 100, 1, false,
        coalesce(var_rpta_alt NOT IN (0, 1), true)
    FROM labelled_obligations
)
SELECT
    table_name,
    count(key) AS n_rows,
    count(key) FILTER (null_id) AS null_ids,
    count(key) - count(DISTINCT key || content) AS repeated_rows,
    count(key) - count(DISTINCT key) AS repeated_keys,
    count(key) - count(try(make_date(y, m, d))) FILTER (y BETWEEN 1900 AND 2099) AS bad_dates,
    count(key) FILTER (bad_value) AS bad_values
FROM unnest([
    'target_obligations', 'customer_snapshots', 'score_history', 'payment_history',
    'labelled_obligations'
]) tables (table_name)
LEFT JOIN described USING (table_name)
GROUP BY table_name
