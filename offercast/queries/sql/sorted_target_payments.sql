-- uses: payment_lines, calendar_months
SELECT
    row_number() OVER (
        ORDER BY nit_enmascarado, num_oblig_enmascarado, year_month, line_no
    ) AS sort_no,
    line_no,
    nit_enmascarado,
    num_oblig_enmascarado,
    year_month,
    pago_total
FROM payment_lines
SEMI JOIN calendar_months USING (year_month)
SEMI JOIN target_obligations USING (nit_enmascarado, num_oblig_enmascarado)
ANTI JOIN denied_customers USING (nit_enmascarado)
