-- uses: earlier_months
SELECT
    line_no,
    nit_enmascarado,
    num_oblig_enmascarado,
    fecha_var_rpta_alt,
    var_rpta_alt,
    max(prob_propension) FILTER (back = 2) AS prob_propension_2,
    max(prob_propension) FILTER (back = 1) AS prob_propension_1,
    max(prob_propension) FILTER (back = 0) AS prob_propension_0,
    max(prob_alrt_temprana) FILTER (back = 2) AS prob_alrt_temprana_2,
    max(prob_alrt_temprana) FILTER (back = 1) AS prob_alrt_temprana_1,
    max(prob_alrt_temprana) FILTER (back = 0) AS prob_alrt_temprana_0,
    max(prob_auto_cura) FILTER (back = 2) AS prob_auto_cura_2,
    max(prob_auto_cura) FILTER (back = 1) AS prob_auto_cura_1,
    max(prob_auto_cura) FILTER (back = 0) AS prob_auto_cura_0,
    max(pago_total) FILTER (back = 2) AS pago_total_2,
    max(pago_total) FILTER (back = 1) AS pago_total_1,
    max(pago_total) FILTER (back = 0) AS pago_total_0
FROM earlier_months
GROUP BY ALL
