-- The spellings of a missing value in CSV files.
SELECT unnest(['', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None']) AS spelling
