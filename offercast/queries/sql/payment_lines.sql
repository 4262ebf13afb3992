-- The payment lines that have both ids; NaN as null.
SELECT
    * REPLACE (nullif(pago_total, 'NaN'::DOUBLE) AS pago_total),
    fecha_corte // 100 AS year_month
FROM payment_history
WHERE nit_enmascarado IS NOT NULL AND num_oblig_enmascarado IS NOT NULL
