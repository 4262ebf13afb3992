SELECT unnest(range(202305, 202313)) AS year_month
