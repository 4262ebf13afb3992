-- uses: latest_lines
WITH totals AS (
    SELECT
        nit_enmascarado,
        fecha_corte // 100 AS year_month,
        sum(nullif(pago_total, 'NaN'::DOUBLE)) AS paid
    FROM payment_history
    WHERE nit_enmascarado IS NOT NULL AND year_month BETWEEN 202305 AND 202312
    GROUP BY ALL
)
SELECT
    nit_enmascarado,
    year_month - 202307 AS window_idx,
    lag(paid, 2) OVER months AS paid_2,
    lag(paid, 1) OVER months AS paid_1,
    paid AS paid_0,
    segm
FROM (
    SELECT *, unnest(range(202305, 202313)) AS year_month
    FROM (SELECT DISTINCT nit_enmascarado FROM totals)
)
LEFT JOIN totals USING (nit_enmascarado, year_month)
LEFT JOIN latest_lines USING (nit_enmascarado)
WINDOW months AS (PARTITION BY nit_enmascarado ORDER BY year_month)
QUALIFY window_idx >= 0
