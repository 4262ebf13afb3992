-- A quantile lies strictly below a value if its position comes before the value's first rank.
-- uses: repaired_customers, asset_survivors
WITH binned AS (
    SELECT
        nit_enmascarado,
        (rank() OVER (ORDER BY egresos_mes) - 1) * 5 AS place,
        count(*) OVER () - 1 AS span
    FROM asset_survivors
    WHERE egresos_mes IS NOT NULL
)
SELECT repaired_customers.* REPLACE (
    'Q' || (1 + list_sum([(place > span * k)::INT FOR k IN [1, 2, 3, 4]])) AS egresos_mes
)
FROM repaired_customers
SEMI JOIN asset_survivors USING (nit_enmascarado)
LEFT JOIN binned USING (nit_enmascarado)
WHERE tot_patrimonio > 0
