-- uses: measure_cells
SELECT file_id, measure_name,
       count(cell_value) AS number_cells,
       count(*) FILTER (cell_text = '') AS empty_cells,
       count(*) FILTER (cell_text = '.') AS dot_cells,
       count(*) FILTER (unreadable) AS unreadable_cells,
       first(cell_text ORDER BY frequency DESC, cell_text) FILTER (unreadable) AS top_unreadable
FROM (
    SELECT *, cell_value IS NULL AND cell_text NOT IN ('', '.') AS unreadable,
           count(*) OVER (PARTITION BY file_id, measure_name, cell_text) AS frequency
    FROM measure_cells
)
GROUP BY ALL
