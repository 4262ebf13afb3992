-- uses: sorted_target_payments, calendar_months
SELECT
    nit_enmascarado,
    num_oblig_enmascarado,
    row_number() OVER pair - 3 AS window_idx,
    lag(pago_total, 2) OVER pair AS pago_total_2,
    lag(pago_total, 1) OVER pair AS pago_total_1,
    pago_total AS pago_total_0
FROM (
    SELECT *, unnest((SELECT list(year_month) FROM calendar_months)) AS year_month
    FROM (SELECT DISTINCT nit_enmascarado, num_oblig_enmascarado FROM sorted_target_payments)
)
LEFT JOIN sorted_target_payments USING (nit_enmascarado, num_oblig_enmascarado, year_month)
WINDOW pair AS (PARTITION BY nit_enmascarado, num_oblig_enmascarado ORDER BY year_month, line_no)
QUALIFY window_idx >= 0
