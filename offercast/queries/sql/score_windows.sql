-- uses: dense_score_panel
SELECT
    nit_enmascarado,
    num_oblig_enmascarado,
    row_number() OVER pair - 3 AS window_idx,
    lag(prob_propension, 2) OVER pair AS prob_propension_2,
    lag(prob_propension, 1) OVER pair AS prob_propension_1,
    prob_propension AS prob_propension_0,
    lag(prob_alrt_temprana, 2) OVER pair AS prob_alrt_temprana_2,
    lag(prob_alrt_temprana, 1) OVER pair AS prob_alrt_temprana_1,
    prob_alrt_temprana AS prob_alrt_temprana_0,
    lag(prob_auto_cura, 2) OVER pair AS prob_auto_cura_2,
    lag(prob_auto_cura, 1) OVER pair AS prob_auto_cura_1,
    prob_auto_cura AS prob_auto_cura_0
FROM dense_score_panel SEMI JOIN target_obligations USING (nit_enmascarado, num_oblig_enmascarado)
WINDOW pair AS (PARTITION BY nit_enmascarado, num_oblig_enmascarado ORDER BY fecha_corte, line_no)
QUALIFY window_idx >= 0
