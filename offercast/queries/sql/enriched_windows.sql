-- uses: score_windows, payment_windows, customer_profile, product_dimension
SELECT *
FROM score_windows
JOIN payment_windows USING (nit_enmascarado, num_oblig_enmascarado, window_idx)
LEFT JOIN customer_profile USING (nit_enmascarado)
LEFT JOIN product_dimension USING (nit_enmascarado, num_oblig_enmascarado)
