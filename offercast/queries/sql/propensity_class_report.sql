-- uses: scored_responses
WITH counts AS (
    SELECT
        class,
        count(*) FILTER (actual = predicted) AS hits,
        count(*) FILTER (predicted = class) AS called,
        count(*) FILTER (actual = class) AS support
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class FROM scored_responses)
    GROUP BY class
), classes AS (
    SELECT
        *,
        if(called = 0, 0, hits / called) AS p,
        if(support = 0, 0, hits / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
        support / sum(support) OVER () AS share
    FROM counts
)
SELECT class::VARCHAR AS row_name, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT 'accuracy', sum(hits) / sum(support) AS accuracy, accuracy, accuracy, sum(support)::BIGINT
FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share), sum(support)::BIGINT
FROM classes HAVING count(*) > 0
