-- uses: scored_responses
WITH ranked AS (
    SELECT *, (rank() OVER (ORDER BY score) - 1) * 5 AS place, count(*) OVER () - 1 AS span
    FROM scored_responses
)
SELECT
    fecha_var_rpta_alt,
    'Q' || (1 + len([k FOR k IN [1, 2, 3, 4] IF place > span * k])) AS quintile,
    count(*) AS n_lines,
    sum(actual)::BIGINT AS n_accepted,
    avg(actual) AS accept_rate,
    avg(score) AS mean_score
FROM ranked
GROUP BY 1, 2
