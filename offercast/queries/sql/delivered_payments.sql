-- uses: judged_lines
SELECT
    file_id,
    file_line,
    v['nit_enmascarado']::BIGINT AS nit_enmascarado,
    v['num_oblig_enmascarado']::BIGINT AS num_oblig_enmascarado,
    v['fecha_corte']::BIGINT AS fecha_corte,
    v['pago_total']::DOUBLE AS pago_total
FROM judged_lines
WHERE feed = 'payment_history' AND reason IS NULL
