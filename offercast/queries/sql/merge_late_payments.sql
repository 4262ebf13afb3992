-- uses: enlarged_payments, delivered_payments
WITH payment_history AS (FROM enlarged_payments)
SELECT *, EXISTS (
    FROM delivered_payments late
    WHERE late.nit_enmascarado = rebuilt.nit_enmascarado
        AND late.num_oblig_enmascarado = rebuilt.num_oblig_enmascarado
        AND late.fecha_corte // 100 BETWEEN 202305 AND 202312
) AS refreshed
FROM ({payment_windows}) rebuilt
