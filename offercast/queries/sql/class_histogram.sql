-- uses: training_table
WITH logs AS (
    SELECT var_rpta_alt, ln(1 + prob_alrt_temprana_0) AS x
    FROM training_table
    WHERE var_rpta_alt IN (0, 1) AND prob_alrt_temprana_0 > -1
), ranges AS (
    SELECT
        var_rpta_alt,
        min(x) - if(min(x) = max(x), 0.5, 0) AS low,
        max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM logs
    GROUP BY var_rpta_alt
), bins AS (
    SELECT
        var_rpta_alt,
        bin_no,
        low + (high - low) / 30 * bin_no AS low_edge,
        low + (high - low) / 30 * (bin_no + 1) AS high_edge
    FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges)
)
SELECT bins.*, count(*) FILTER (x >= low_edge AND (x < high_edge OR bin_no = 29)) AS n_rows
FROM bins JOIN logs USING (var_rpta_alt)
GROUP BY ALL
