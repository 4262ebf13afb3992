-- Each labelled line with the last score and payment of each of the three months before it.
-- uses: score_lines, payment_lines
WITH asked AS (
    SELECT
        *,
        fecha_var_rpta_alt // 100 * 12 + fecha_var_rpta_alt % 100 - 2 - back AS ordinal,
        if(
            fecha_var_rpta_alt % 100 BETWEEN 1 AND 12, ordinal // 12 * 100 + ordinal % 12 + 1, NULL
        ) AS year_month
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM labelled_obligations)
)
SELECT asked.*, prob_propension, prob_alrt_temprana, prob_auto_cura, pago_total
FROM asked
LEFT JOIN (
    SELECT DISTINCT ON (nit_enmascarado, num_oblig_enmascarado, year_month) *
    FROM score_lines ORDER BY line_no DESC
) USING (nit_enmascarado, num_oblig_enmascarado, year_month)
LEFT JOIN (
    SELECT DISTINCT ON (nit_enmascarado, num_oblig_enmascarado, year_month) *
    FROM payment_lines ORDER BY line_no DESC
) USING (nit_enmascarado, num_oblig_enmascarado, year_month)
