-- Every attribute of every snapshot as a row of its own.
WITH dated AS (SELECT *, year::HUGEINT * 100 + month <= 202309 AS is_fit FROM customer_snapshots)
SELECT line_no, is_fit, column_name, word, NULL::DOUBLE AS x
FROM dated UNPIVOT INCLUDE NULLS (
    word FOR column_name IN (genero_cli, estado_civil, tipo_vivienda, segm, region_of)
)
UNION ALL
SELECT line_no, is_fit, column_name, NULL, nullif(x, 'NaN'::DOUBLE)
FROM dated UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    edad_cli, num_hijos, personas_dependientes, total_ing,
    tot_activos, tot_pasivos, egresos_mes, tot_patrimonio
))
