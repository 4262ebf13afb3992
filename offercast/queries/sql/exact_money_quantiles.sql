-- uses: money_amounts
WITH measured AS (
    SELECT
        column_name,
        count(amount) AS n_values,
        quantile_cont(amount, [0.01, 0.02, 0.2, 0.4, 0.6, 0.8, 0.98, 0.99]) AS levels
    FROM unnest(['pago_total', 'total_ing', 'tot_activos', 'egresos_mes']) measures (column_name)
    LEFT JOIN money_amounts USING (column_name)
    GROUP BY column_name
)
SELECT
    column_name,
    unnest([1, 2, 20, 40, 60, 80, 98, 99])::BIGINT AS pct,
    n_values,
    unnest(levels) AS quantile_value
FROM measured
