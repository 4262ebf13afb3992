-- uses: judged_lines
SELECT
    file_id,
    file_line,
    v['nit_enmascarado']::BIGINT AS nit_enmascarado,
    v['num_oblig_enmascarado']::BIGINT AS num_oblig_enmascarado,
    v['fecha_corte']::BIGINT AS fecha_corte,
    v['prob_propension']::DOUBLE AS prob_propension,
    v['prob_alrt_temprana']::DOUBLE AS prob_alrt_temprana,
    v['prob_auto_cura']::DOUBLE AS prob_auto_cura
FROM judged_lines
WHERE feed = 'score_history' AND reason IS NULL
