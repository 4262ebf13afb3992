-- uses: earlier_months
SELECT
    fecha_var_rpta_alt,
    var_rpta_alt AS actual,
    prob_propension AS score,
    (prob_propension >= 0.5)::BIGINT AS predicted
FROM earlier_months
WHERE back = 0 AND var_rpta_alt IN (0, 1) AND prob_propension IS NOT NULL
