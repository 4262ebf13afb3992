-- uses: score_windows, payment_windows, customer_profile, enriched_windows, training_table
WITH panels AS (
    SELECT * FROM score_windows
    JOIN payment_windows USING (nit_enmascarado, num_oblig_enmascarado, window_idx)
    WHERE window_idx = 0
)
SELECT 1::BIGINT AS stage_no, 'panels' AS stage, count(*) AS n_rows FROM panels
UNION ALL
SELECT 2, 'customers', count(*) FROM panels LEFT JOIN customer_profile USING (nit_enmascarado)
UNION ALL
SELECT 3, 'products', count(*) FROM enriched_windows WHERE window_idx = 0
UNION ALL
SELECT 4, 'labels', count(*) FROM training_table WHERE window_idx = 0
