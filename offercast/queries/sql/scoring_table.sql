-- uses: enriched_windows
SELECT * FROM enriched_windows WHERE window_idx = 5
