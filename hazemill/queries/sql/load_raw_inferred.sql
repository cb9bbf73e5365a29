-- uses: extract_fields, extract_lines, accepted_lines
SELECT column_name,
       if(count(cell) = count(*) FILTER (isfinite(try_cast(cell AS DOUBLE)))
          AND column_name <> 'timestamp', 'double', 'string') AS data_type,
       (SELECT count(*) FROM accepted_lines) AS row_count,
       (SELECT count(*) FROM accepted_lines) - count(cell) AS null_count,
       if(data_type = 'double', max(try_cast(cell AS DOUBLE)), NULL) AS max_value
FROM (SELECT DISTINCT unnest(header) AS column_name FROM extract_fields WHERE file_accepted)
LEFT JOIN (
    SELECT unnest(header) AS column_name, unnest(cells) AS cell
    FROM extract_lines
    WHERE line_accepted
) USING (column_name)
GROUP BY column_name
