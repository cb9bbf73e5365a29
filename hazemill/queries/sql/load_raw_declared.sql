-- uses: accepted_lines
SELECT * EXCLUDE (file_name) FROM accepted_lines
