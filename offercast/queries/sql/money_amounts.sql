-- uses: attribute_values
SELECT 'pago_total' AS column_name, pago_total AS amount
FROM payment_history
WHERE NOT isnan(pago_total)
UNION ALL
SELECT column_name, x
FROM attribute_values
WHERE x IS NOT NULL AND regexp_matches(column_name, '^(tot|egresos)')
