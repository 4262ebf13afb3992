WITH seen AS (
    SELECT column_name, raw_value
    FROM customer_snapshots
    UNPIVOT (raw_value FOR column_name IN (estado_civil, tipo_vivienda, region_of))
    UNION ALL
    SELECT column_name, raw_value
    FROM labelled_obligations UNPIVOT (raw_value FOR column_name IN (producto, aplicativo))
)
SELECT
    column_name,
    raw_value,
    coalesce(rule.clean_value, raw_value) AS clean_value,
    rule.clean_value IS NOT NULL AS has_rule,
    count(*) AS n_lines
FROM seen LEFT JOIN recode_rules rule USING (column_name, raw_value)
GROUP BY ALL
