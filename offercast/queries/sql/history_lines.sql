-- Both histories' lines in the calendar, with their values as comparable text.
-- uses: score_lines, payment_lines, calendar_months
SELECT * FROM (
    SELECT
        'score_history' AS table_name, nit_enmascarado, num_oblig_enmascarado, year_month, line_no,
        json_array(prob_propension + 0, prob_alrt_temprana + 0, prob_auto_cura + 0) AS content
    FROM score_lines
    UNION ALL
    SELECT
        'payment_history', nit_enmascarado, num_oblig_enmascarado, year_month, line_no,
        json_array(fecha_corte, pago_total + 0)
    FROM payment_lines
) SEMI JOIN calendar_months USING (year_month)
