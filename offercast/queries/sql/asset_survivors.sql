-- uses: income_survivors
SELECT * FROM income_survivors
WHERE tot_activos > 0
QUALIFY (count(*) OVER (ORDER BY tot_activos) - 1) * 100 >= count(*) OVER () - 1
    AND (rank() OVER (ORDER BY tot_activos) - 1) * 100 <= (count(*) OVER () - 1) * 99
