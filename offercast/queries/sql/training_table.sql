-- uses: enriched_windows, label_windows
SELECT line_no, enriched_windows.*, num_oblig_orig_enmascarado, fecha_var_rpta_alt, var_rpta_alt
FROM enriched_windows JOIN label_windows USING (nit_enmascarado, num_oblig_enmascarado, window_idx)
