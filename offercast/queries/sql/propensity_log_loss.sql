-- uses: scored_responses
SELECT
    fecha_var_rpta_alt,
    count(*) AS n_lines,
    avg(-ln(greatest(if(actual = 1, score, 1 - score), 1e-15))) AS mean_loss,
    avg(-ln(greatest(if(actual = 1, share, 1 - share), 1e-15))) AS constant_loss
FROM (
    SELECT *, avg(actual) OVER (PARTITION BY fecha_var_rpta_alt) AS share
    FROM scored_responses
    WHERE score BETWEEN 0 AND 1
)
GROUP BY fecha_var_rpta_alt
