-- uses: score_lines
SELECT
    concat_ws('#', nit_enmascarado, num_oblig_orig_enmascarado, num_oblig_enmascarado) AS id,
    if(prob_propension >= 0.5, 1, 0)::BIGINT AS var_rpta_alt
FROM target_obligations
LEFT JOIN (
    SELECT DISTINCT ON (nit_enmascarado, num_oblig_enmascarado) *
    FROM score_lines
    WHERE year_month BETWEEN 202305 AND 202312 AND prob_propension IS NOT NULL
    ORDER BY year_month DESC, line_no DESC
) USING (nit_enmascarado, num_oblig_enmascarado)
