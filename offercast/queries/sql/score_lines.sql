-- The score lines that have both ids; NaN as null.
SELECT
    line_no,
    nit_enmascarado,
    num_oblig_enmascarado,
    fecha_corte AS year_month,
    nullif(prob_propension, 'NaN'::DOUBLE) AS prob_propension,
    nullif(prob_alrt_temprana, 'NaN'::DOUBLE) AS prob_alrt_temprana,
    nullif(prob_auto_cura, 'NaN'::DOUBLE) AS prob_auto_cura
FROM score_history
WHERE nit_enmascarado IS NOT NULL AND num_oblig_enmascarado IS NOT NULL
