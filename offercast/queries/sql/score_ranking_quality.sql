WITH latest AS (
    SELECT * FROM score_history
    QUALIFY line_no = max(line_no) OVER (
        PARTITION BY nit_enmascarado, num_oblig_enmascarado, fecha_corte
    )
), judged AS (
    SELECT l.fecha_var_rpta_alt AS month, l.var_rpta_alt AS label,
           unnest(['prob_propension', 'prob_alrt_temprana', 'prob_auto_cura']) AS score_name,
           unnest([prob_propension, prob_alrt_temprana, prob_auto_cura]) AS score
    FROM labelled_obligations l JOIN latest h USING (nit_enmascarado, num_oblig_enmascarado)
    WHERE l.var_rpta_alt IN (0, 1)
      AND l.fecha_var_rpta_alt % 100 BETWEEN 1 AND 12
      AND h.fecha_corte = l.fecha_var_rpta_alt - if(l.fecha_var_rpta_alt % 100 = 1, 89, 1)
), ranked AS (
    SELECT *,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           sum(label) OVER rising / nullif(sum(label) OVER whole, 0)
               - sum(1 - label) OVER rising / nullif(sum(1 - label) OVER whole, 0) AS gap
    FROM (SELECT *, unnest([month, 0]) AS period FROM judged WHERE NOT isnan(score))
    WINDOW whole AS (PARTITION BY score_name, period),
           rising AS (PARTITION BY score_name, period ORDER BY score)
)
SELECT score_name, period AS fecha_var_rpta_alt, count(*) AS n_lines,
       sum(label)::BIGINT AS n_accepted,
       (sum(mid_rank * label) - n_accepted * (n_accepted + 1) / 2)
           / nullif(n_accepted * (n_lines - n_accepted), 0) AS roc_auc,
       max(abs(gap)) AS ks
FROM ranked
GROUP BY score_name, period
