WITH cells AS (
    SELECT 'score_history' AS table_name, column_name, x
    FROM score_history UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS('^prob_')))
    UNION ALL
    SELECT 'payment_history', 'pago_total', pago_total FROM payment_history
), counts AS (
    SELECT table_name, column_name, if(isnan(x), NULL, x) AS x, count(*) AS n FROM cells GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    coalesce(sum(n) FILTER (x IS NOT NULL), 0)::BIGINT AS n_filled,
    coalesce(sum(n) FILTER (x IS NULL), 0)::BIGINT AS n_null,
    first(x ORDER BY n DESC, x) FILTER (x IS NOT NULL) AS mode_value,
    coalesce(max(n) FILTER (x IS NOT NULL), 0) AS mode_count
FROM counts
GROUP BY table_name, column_name
