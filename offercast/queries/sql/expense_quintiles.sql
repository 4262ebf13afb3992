-- uses: latest_lines
WITH ranked AS (
    SELECT
        nit_enmascarado,
        (rank() OVER (ORDER BY egresos_mes) - 1) * 5 AS place,
        count(*) OVER () - 1 AS span,
        quantile_cont(egresos_mes, [0, 0.2, 0.4, 0.6, 0.8, 1]) OVER () AS edges
    FROM latest_lines
    WHERE egresos_mes IS NOT NULL
), binned AS (
    SELECT *, 1 + len([k FOR k IN [1, 2, 3, 4] IF place > span * k]) AS bin FROM ranked
)
SELECT
    nit_enmascarado,
    egresos_mes,
    'Q' || bin AS quintile,
    edges[bin] AS low_edge,
    edges[bin + 1] AS high_edge
FROM latest_lines LEFT JOIN binned USING (nit_enmascarado)
