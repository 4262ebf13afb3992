-- uses: payment_lines
WITH kept AS (SELECT * FROM payment_lines WHERE year_month BETWEEN 202301 AND 202312)
SELECT
    nit_enmascarado,
    num_oblig_enmascarado,
    row_number() OVER pair - 6 AS window_idx,
    lag(pago_total, 5) OVER pair AS pago_total_5,
    lag(pago_total, 4) OVER pair AS pago_total_4,
    lag(pago_total, 3) OVER pair AS pago_total_3,
    lag(pago_total, 2) OVER pair AS pago_total_2,
    lag(pago_total, 1) OVER pair AS pago_total_1,
    pago_total AS pago_total_0
FROM (
    SELECT *, unnest(range(202301, 202313)) AS year_month
    FROM (SELECT DISTINCT nit_enmascarado, num_oblig_enmascarado FROM kept)
)
LEFT JOIN kept USING (nit_enmascarado, num_oblig_enmascarado, year_month)
WINDOW pair AS (PARTITION BY nit_enmascarado, num_oblig_enmascarado ORDER BY year_month, line_no)
QUALIFY window_idx >= 0
