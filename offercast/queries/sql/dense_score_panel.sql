-- uses: score_lines, calendar_months
WITH kept AS (SELECT * FROM score_lines SEMI JOIN calendar_months USING (year_month))
SELECT
    nit_enmascarado,
    num_oblig_enmascarado,
    year_month AS fecha_corte,
    line_no,
    prob_propension,
    prob_alrt_temprana,
    prob_auto_cura
FROM (
    SELECT *, unnest((SELECT list(year_month) FROM calendar_months)) AS year_month
    FROM (SELECT DISTINCT nit_enmascarado, num_oblig_enmascarado FROM kept)
)
LEFT JOIN kept USING (nit_enmascarado, num_oblig_enmascarado, year_month)
