WITH recoded AS (
    SELECT
        nit_enmascarado,
        num_oblig_enmascarado,
        coalesce(product.clean_value, producto) AS producto,
        coalesce(booking.clean_value, aplicativo) AS aplicativo
    FROM (
        SELECT DISTINCT ON (nit_enmascarado, num_oblig_enmascarado) *
        FROM labelled_obligations ORDER BY line_no
    )
    LEFT JOIN recode_rules product
        ON product.column_name = 'producto' AND product.raw_value = producto
    LEFT JOIN recode_rules booking
        ON booking.column_name = 'aplicativo' AND booking.raw_value = aplicativo
)
SELECT * FROM recoded WHERE producto IS NULL OR producto NOT IN ('especial', 'digital')
