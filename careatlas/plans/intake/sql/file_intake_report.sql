-- uses: split_lines, named_columns, resolved_columns
WITH headers AS (
    SELECT file_id, max(width) AS width, bool_or(column_name = 'fips_st_cnty') AS has_key
    FROM named_columns GROUP BY file_id
)
SELECT f.file_id, release_year, category,
       CASE WHEN width IS NULL THEN 'missing' WHEN NOT has_key THEN 'no_key'
            WHEN count(s.line_id) = 0 THEN 'empty' ELSE 'usable' END AS status,
       coalesce(width, 0) AS header_cells,
       (SELECT count(*) FROM resolved_columns AS r WHERE r.file_id = f.file_id)::INT
           AS measures_matched,
       count(s.line_id) AS data_lines,
       count(l.line_id) - count(s.line_id) AS blank_lines,
       count(*) FILTER (len(s.cells) < width) AS short_lines,
       count(*) FILTER (len(s.cells) > width) AS long_lines
FROM release_files AS f
LEFT JOIN headers AS h ON h.file_id = f.file_id
LEFT JOIN csv_lines AS l ON l.file_id = h.file_id
LEFT JOIN split_lines AS s ON s.line_id = l.line_id
GROUP BY f.file_id, release_year, category, width, has_key
