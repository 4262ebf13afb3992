-- Each customer's snapshot with the greatest date, then the lowest line number; NaN as null.
SELECT * REPLACE (
    nullif(edad_cli, 'NaN'::DOUBLE) AS edad_cli,
    nullif(num_hijos, 'NaN'::DOUBLE) AS num_hijos,
    nullif(personas_dependientes, 'NaN'::DOUBLE) AS personas_dependientes,
    nullif(total_ing, 'NaN'::DOUBLE) AS total_ing,
    nullif(tot_activos, 'NaN'::DOUBLE) AS tot_activos,
    nullif(tot_pasivos, 'NaN'::DOUBLE) AS tot_pasivos,
    nullif(egresos_mes, 'NaN'::DOUBLE) AS egresos_mes,
    nullif(tot_patrimonio, 'NaN'::DOUBLE) AS tot_patrimonio
)
FROM customer_snapshots
WHERE nit_enmascarado IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY nit_enmascarado ORDER BY year DESC, month DESC, ingestion_day DESC, line_no
) = 1
