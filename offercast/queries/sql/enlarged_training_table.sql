-- uses: enlarged_snapshots, enlarged_scores, enlarged_payments, delivered_labels
-- A labelled line is known by its file and line, and the book's own lines sort first.
WITH identified AS (
    SELECT * EXCLUDE (file_id, file_line) REPLACE (
        {'delivered': line_no IS NULL, 'file': file_id, 'line': coalesce(line_no, file_line)}
        AS line_no
    )
    FROM (FROM labelled_obligations UNION ALL BY NAME FROM delivered_labels)
    WHERE COLUMNS('_enmascarado$|^fecha_') IS NOT NULL
)
SELECT * FROM (
    WITH
        customer_snapshots AS (FROM enlarged_snapshots),
        score_history AS (FROM enlarged_scores),
        payment_history AS (FROM enlarged_payments),
        labelled_obligations AS (FROM identified)
    SELECT * FROM ({training_table})
)
