-- The exact counts that approx_monthly_coverage estimates.
-- uses: history_lines
SELECT
    table_name,
    coalesce(year_month, 0) AS year_month,
    count(*) AS n_lines,
    count(DISTINCT nit_enmascarado) AS n_customers,
    count(DISTINCT (nit_enmascarado, num_oblig_enmascarado)) AS n_pairs
FROM history_lines
GROUP BY table_name, ROLLUP (history_lines.year_month)
