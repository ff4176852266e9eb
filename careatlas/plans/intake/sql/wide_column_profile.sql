-- uses: line_cells
SELECT file_id, column_name,
       count(cell_value) AS number_cells,
       count(*) - count(cell_value) AS missing_cells,
       count(*) FILTER (cell_value = 0) AS zero_cells,
       min(cell_value) AS min_value, max(cell_value) AS max_value,
       avg(cell_value) AS mean_value, stddev_pop(cell_value) AS stddev_value
FROM line_cells
WHERE data_year IS NOT NULL
GROUP BY ALL
