-- uses: measure_cells
SELECT line_id, release_year, category, fips_st_cnty, measure_name, data_year,
       cell_value AS measure_value
FROM measure_cells
