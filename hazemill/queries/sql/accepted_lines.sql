-- uses: extract_lines
SELECT * EXCLUDE (header, cells, line_accepted) FROM extract_lines WHERE line_accepted
