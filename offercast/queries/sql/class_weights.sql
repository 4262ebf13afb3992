SELECT
    line_no,
    var_rpta_alt,
    count(*) OVER ()
        / (count(DISTINCT var_rpta_alt) OVER () * count(*) OVER (PARTITION BY var_rpta_alt))
        AS balanced_weight,
    if(var_rpta_alt = 1, 1.5, 1)::DOUBLE AS positive_weight
FROM labelled_obligations
WHERE var_rpta_alt IN (0, 1)
