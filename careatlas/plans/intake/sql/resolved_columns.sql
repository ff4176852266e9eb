-- Per file and measure, the dated column of the most wanted year that the header has.
-- uses: named_columns, measure_names
SELECT file_id, measure_name, column_name, header_cell, cell_position, data_year,
       list_position(year_suffixes, column_name[-2:]) AS suffix_rank
FROM named_columns JOIN measure_names USING (category, base_name)
WHERE suffix_rank IS NOT NULL
QUALIFY suffix_rank = min(suffix_rank) OVER (PARTITION BY file_id, measure_name)
