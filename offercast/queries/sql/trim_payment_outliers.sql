-- A value lies within two quantiles if its run of ranks reaches both of their positions.
SELECT * FROM payment_history
WHERE pago_total > 0 AND NOT isnan(pago_total)
QUALIFY (count(*) OVER (ORDER BY pago_total) - 1) * 100 >= count(*) OVER () - 1
    AND (rank() OVER (ORDER BY pago_total) - 1) * 100 <= (count(*) OVER () - 1) * 99
