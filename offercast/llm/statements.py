"""Reference implementations of four queries in DuckDB SQL, used to compare results."""

EXACT_DEDUP = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""

LINE_DEDUP = """
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') = '' AS is_empty,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, is_empty, unnest(parts) AS line,
               generate_subscripts(parts, 1) AS place
        FROM split
    )
), boilerplate AS (
    SELECT bare, true AS goes
    FROM (SELECT DISTINCT bare, source FROM lines WHERE bare <> '')
    GROUP BY bare
    HAVING count(*) >= 10
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text,
       count(*) FILTER (NOT is_empty) AS n_lines,
       count(goes) AS n_removed
FROM lines LEFT JOIN boilerplate USING (bare)
GROUP BY doc_id
"""

JACCARD_JOIN = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text
    ) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), shared AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

WORD_OCCURRENCES = r"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\xC0-\xFF]+'
)) AS word
FROM documents
"""

# Query fragment that follows an `occurrences` CTE, where each row is `n` occurrences of `word`.
VARIANTS_OF_OCCURRENCES = """
words AS MATERIALIZED (
    SELECT word, sum(n)::BIGINT AS n
    FROM occurrences WHERE length(word) >= 6 GROUP BY word HAVING sum(n) >= 5
), deletions AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other
    FROM deletions a JOIN deletions b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions
), best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
           max(n) AS best_n
    FROM near JOIN words ON words.word = other
    GROUP BY near.word
), forms AS MATERIALIZED (
    SELECT word, if(best_n >= 5 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 5 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), paths AS (
    SELECT word, word AS root, form AS next FROM forms
    UNION ALL
    SELECT paths.word, forms.word, forms.form FROM paths JOIN forms ON forms.word = next
)
SELECT word, form, root, n, n_near, form_n
FROM forms JOIN paths USING (word)
WHERE next IS NULL
"""

SPELLING_VARIANTS = f"""
WITH RECURSIVE occurrences AS (SELECT word, 1 AS n FROM ({WORD_OCCURRENCES})),
{VARIANTS_OF_OCCURRENCES}
"""
