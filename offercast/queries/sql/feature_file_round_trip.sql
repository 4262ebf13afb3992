-- uses: training_table, null_spellings
SELECT * REPLACE (
    if(genero_cli IN (FROM null_spellings), NULL, genero_cli) AS genero_cli,
    if(estado_civil IN (FROM null_spellings), NULL, estado_civil) AS estado_civil,
    if(tipo_vivienda IN (FROM null_spellings), NULL, tipo_vivienda) AS tipo_vivienda,
    if(segm IN (FROM null_spellings), NULL, segm) AS segm,
    if(region_of IN (FROM null_spellings), NULL, region_of) AS region_of,
    if(producto IN (FROM null_spellings), NULL, producto) AS producto,
    if(aplicativo IN (FROM null_spellings), NULL, aplicativo) AS aplicativo
)
FROM training_table
