-- uses: attribute_values
SELECT
    line_no,
    is_fit,
    coalesce(list((word IS NOT DISTINCT FROM slot)::INT ORDER BY list_position(
        ['genero_cli', 'estado_civil', 'tipo_vivienda', 'segm', 'region_of'], column_name
    ), slot) FILTER (slot IS NOT NULL), []) AS encoded
FROM attribute_values
LEFT JOIN (
    SELECT DISTINCT column_name, word AS slot FROM attribute_values WHERE is_fit
) USING (column_name)
GROUP BY line_no, is_fit
