-- uses: named_columns, resolved_columns, measure_names
SELECT file_id, release_year, category, measure_name AS wanted_column,
       header_cell, cell_position, data_year, suffix_rank
FROM release_files
JOIN measure_names USING (category)
LEFT JOIN resolved_columns USING (file_id, measure_name)
WHERE header_line IS NOT NULL
UNION ALL
SELECT file_id, release_year, category, column_name, header_cell, cell_position, NULL, NULL
FROM (
    SELECT file_id, release_year, category,
           unnest(CASE WHEN category = 'hp'
               THEN ['fips_st_cnty', 'st_name', 'st_name_abbrev', 'cnty_name', 'fips_st', 'fips_cnty']
               ELSE ['fips_st_cnty'] END) AS column_name
    FROM release_files WHERE header_line IS NOT NULL
)
LEFT JOIN named_columns USING (file_id, release_year, category, column_name)
