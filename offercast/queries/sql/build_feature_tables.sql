-- uses: training_table, scoring_table
SELECT 'training' AS dataset, * FROM training_table
UNION ALL BY NAME
SELECT 'scoring' AS dataset, * FROM scoring_table
