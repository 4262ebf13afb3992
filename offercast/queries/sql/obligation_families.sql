WITH RECURSIVE given AS (
    SELECT num_oblig_enmascarado AS a, num_oblig_orig_enmascarado AS b FROM labelled_obligations
    UNION
    SELECT num_oblig_enmascarado, num_oblig_orig_enmascarado FROM target_obligations
), links AS (
    SELECT a, b FROM given UNION SELECT b, a FROM given
), reached (a, b) AS (
    SELECT a, a FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS obligation_id, min(b) AS family_id, count(*) AS family_size FROM reached GROUP BY a
