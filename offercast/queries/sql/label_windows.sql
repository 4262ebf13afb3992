SELECT
    line_no,
    nit_enmascarado,
    num_oblig_enmascarado,
    num_oblig_orig_enmascarado,
    fecha_var_rpta_alt,
    var_rpta_alt,
    dense_rank() OVER (ORDER BY fecha_var_rpta_alt) - 1 AS window_idx
FROM labelled_obligations
