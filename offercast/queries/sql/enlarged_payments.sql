-- uses: delivered_payments
SELECT * EXCLUDE (file_id, file_line)
    REPLACE (row_number() OVER (ORDER BY line_no NULLS LAST, file_id, file_line) AS line_no)
FROM (FROM payment_history UNION ALL BY NAME FROM delivered_payments)
