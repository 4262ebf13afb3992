-- uses: scored_responses
WITH judged AS (
    SELECT threshold_pct, actual, score >= threshold_pct / 100 AS called
    FROM (SELECT *, unnest(range(1, 100)) AS threshold_pct FROM scored_responses)
)
SELECT
    threshold_pct,
    count(*) FILTER (called AND actual = 1) AS tp,
    count(*) FILTER (called AND actual = 0) AS fp,
    count(*) FILTER (NOT called AND actual = 1) AS fn,
    count(*) FILTER (NOT called AND actual = 0) AS tn,
    list_avg(
        [2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)]
    ) AS macro_f1
FROM range(1, 100) thresholds (threshold_pct) LEFT JOIN judged USING (threshold_pct)
GROUP BY threshold_pct
