-- One row per file and header name: its last cell, and its base name and year if it is dated.
-- uses: split_lines
SELECT file_id, release_year, category, year_suffixes, column_name, header_cell,
       cell_position::INT AS cell_position, width::INT AS width,
       nullif(regexp_extract(column_name, '^(.+)_[0-9]{2}$', 1), '') AS base_name,
       CASE WHEN base_name IS NOT NULL THEN 2000 + column_name[-2:]::INT END AS data_year
FROM (
    SELECT file_id, len(cells) AS width, unnest(cells) AS header_cell,
           lower(unnest(texts)) AS column_name, generate_subscripts(cells, 1) AS cell_position
    FROM split_lines WHERE line_id IS NULL
)
JOIN release_files USING (file_id)
QUALIFY cell_position = max(cell_position) OVER (PARTITION BY file_id, column_name)
