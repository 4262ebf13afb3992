-- uses: judged_lines
SELECT * EXCLUDE (v) FROM judged_lines WHERE reason IS NOT NULL
