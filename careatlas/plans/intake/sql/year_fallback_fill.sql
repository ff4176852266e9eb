-- uses: measure_cells, line_cells
SELECT m.line_id, m.release_year, m.fips_st_cnty, m.measure_name, m.data_year AS wanted_year,
       o.data_year AS used_year, o.cell_value AS filled_value
FROM measure_cells AS m
LEFT JOIN (
    SELECT *, list_position(year_suffixes, column_name[-2:]) AS suffix_rank
    FROM line_cells WHERE cell_value IS NOT NULL AND suffix_rank IS NOT NULL
) AS o USING (line_id, base_name)
WHERE m.cell_value IS NULL
QUALIFY row_number() OVER (PARTITION BY m.line_id, m.measure_name ORDER BY suffix_rank) = 1
