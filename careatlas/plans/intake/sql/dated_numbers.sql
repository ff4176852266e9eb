-- Every number in a dated column on a line that has a county code.
-- uses: line_cells
SELECT county_fips_code, category, base_name, data_year, release_year, line_id, cell_value
FROM line_cells
WHERE county_fips_code IS NOT NULL AND data_year IS NOT NULL AND cell_value IS NOT NULL
