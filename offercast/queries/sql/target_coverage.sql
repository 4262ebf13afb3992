-- uses: history_lines
WITH pairs AS (
    SELECT nit_enmascarado, num_oblig_enmascarado, count(*) AS n_targets
    FROM target_obligations
    GROUP BY ALL
), counted AS (
    SELECT
        pairs.*,
        count(DISTINCT year_month) FILTER (table_name = 'score_history') AS score_months,
        count(DISTINCT year_month) FILTER (table_name = 'payment_history') AS payment_months
    FROM pairs LEFT JOIN history_lines USING (nit_enmascarado, num_oblig_enmascarado)
    GROUP BY ALL
)
SELECT
    *,
    EXISTS (FROM customer_snapshots s WHERE s.nit_enmascarado = c.nit_enmascarado) AS has_snapshot,
    EXISTS (
        FROM labelled_obligations l
        WHERE l.nit_enmascarado = c.nit_enmascarado
            AND l.num_oblig_enmascarado = c.num_oblig_enmascarado
    ) AS has_offer,
    CASE
        WHEN nit_enmascarado IN (FROM denied_customers) THEN 'denied'
        WHEN score_months = 0 THEN 'no_scores'
        WHEN payment_months = 0 THEN 'no_payments'
        ELSE 'scored'
    END AS status
FROM counted c
