-- uses: latest_lines, income_survivors, asset_survivors
WITH steps (step_no, step_name, n_kept, bounds) AS (
    SELECT 0, 'latest', count(*), NULL::DOUBLE[] FROM latest_lines
    UNION ALL
    SELECT 1, 'income_positive', count(*), NULL FROM latest_lines WHERE total_ing > 0
    UNION ALL
    SELECT 2, 'income_trim', (SELECT count(*) FROM income_survivors),
        quantile_cont(ln(1 + total_ing), [0.02, 0.98])
    FROM latest_lines WHERE total_ing > 0
    UNION ALL
    SELECT 3, 'assets_positive', count(*), NULL FROM income_survivors WHERE tot_activos > 0
    UNION ALL
    SELECT 4, 'assets_trim', (SELECT count(*) FROM asset_survivors),
        quantile_cont(ln(1 + tot_activos), [0.01, 0.99])
    FROM income_survivors WHERE tot_activos > 0
    UNION ALL
    SELECT 5, 'net_worth_positive', count(*), NULL FROM asset_survivors WHERE tot_patrimonio > 0
)
SELECT
    step_no::BIGINT AS step_no,
    step_name,
    n_kept,
    coalesce(lag(n_kept) OVER (ORDER BY step_no) - n_kept, 0) AS n_removed,
    bounds[1] AS log_low,
    bounds[2] AS log_high
FROM steps
