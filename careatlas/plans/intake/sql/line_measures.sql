-- Each data line with maps from measure to number and from place column to text.
-- uses: data_lines, line_cells, measure_cells
SELECT line_id, release_year, category, fips_st_cnty, county_fips_code, measures, places
FROM data_lines
LEFT JOIN (
    SELECT line_id, map_from_entries(list((measure_name, cell_value))) AS measures
    FROM measure_cells GROUP BY line_id
) USING (line_id)
LEFT JOIN (
    SELECT line_id, map_from_entries(list((column_name, nullif(cell_text, '')))) AS places
    FROM line_cells
    WHERE column_name IN ('st_name', 'st_name_abbrev', 'cnty_name', 'fips_st', 'fips_cnty')
    GROUP BY line_id
) USING (line_id)
