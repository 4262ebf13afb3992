-- The columns that each feed's files must carry, by type.
SELECT feed, kind, unnest(string_split(listed, ' ')) AS column_name
FROM (VALUES
    ('customer_snapshots', 'bigint', 'nit_enmascarado year month ingestion_day'),
    ('customer_snapshots', 'string', 'genero_cli estado_civil tipo_vivienda segm region_of'),
    ('customer_snapshots', 'double', 'edad_cli num_hijos personas_dependientes total_ing'),
    ('customer_snapshots', 'double', 'tot_activos tot_pasivos egresos_mes tot_patrimonio'),
    ('score_history', 'bigint', 'nit_enmascarado num_oblig_enmascarado fecha_corte'),
    ('score_history', 'double', 'prob_propension prob_alrt_temprana prob_auto_cura'),
    ('payment_history', 'bigint', 'nit_enmascarado num_oblig_enmascarado fecha_corte'),
    ('payment_history', 'double', 'pago_total'),
    ('labelled_obligations', 'bigint', 'nit_enmascarado num_oblig_enmascarado var_rpta_alt'),
    ('labelled_obligations', 'bigint', 'num_oblig_orig_enmascarado fecha_var_rpta_alt'),
    ('labelled_obligations', 'string', 'producto aplicativo')
) kinds (feed, kind, listed)
