-- A value lies within two quantiles if its run of ranks reaches both of their positions.
-- uses: latest_lines
SELECT * FROM latest_lines
WHERE total_ing > 0
QUALIFY (count(*) OVER (ORDER BY total_ing) - 1) * 100 >= (count(*) OVER () - 1) * 2
    AND (rank() OVER (ORDER BY total_ing) - 1) * 100 <= (count(*) OVER () - 1) * 98
