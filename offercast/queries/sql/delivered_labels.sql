-- uses: judged_lines
SELECT
    file_id,
    file_line,
    v['nit_enmascarado']::BIGINT AS nit_enmascarado,
    v['num_oblig_orig_enmascarado']::BIGINT AS num_oblig_orig_enmascarado,
    v['num_oblig_enmascarado']::BIGINT AS num_oblig_enmascarado,
    v['fecha_var_rpta_alt']::BIGINT AS fecha_var_rpta_alt,
    v['var_rpta_alt']::BIGINT AS var_rpta_alt,
    v['producto'] AS producto,
    v['aplicativo'] AS aplicativo
FROM judged_lines
WHERE feed = 'labelled_obligations' AND reason IS NULL
