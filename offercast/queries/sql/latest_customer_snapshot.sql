-- uses: latest_lines
SELECT
    nit_enmascarado,
    line_no,
    printf('%04d%02d%02d', year, month, ingestion_day) AS ingestion,
    * EXCLUDE (nit_enmascarado, line_no, year, month, ingestion_day)
FROM latest_lines
