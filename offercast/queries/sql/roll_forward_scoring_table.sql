-- uses: enlarged_snapshots, enlarged_scores, enlarged_payments, enlarged_labels
WITH
    customer_snapshots AS (FROM enlarged_snapshots),
    labelled_obligations AS (FROM enlarged_labels),
    -- Moving both histories back by a month has the effect of moving the calendar on.
    score_history AS (
        SELECT * REPLACE (if(fecha_corte = 202401, 202312, fecha_corte - 1) AS fecha_corte)
        FROM enlarged_scores
        WHERE fecha_corte BETWEEN 202306 AND 202312 OR fecha_corte = 202401
    ),
    payment_history AS (
        SELECT * REPLACE (
            if(fecha_corte // 100 = 202401, 20231201, fecha_corte - 100) AS fecha_corte
        )
        FROM enlarged_payments
        WHERE fecha_corte // 100 BETWEEN 202306 AND 202312 OR fecha_corte // 100 = 202401
    )
SELECT * FROM ({scoring_table})
