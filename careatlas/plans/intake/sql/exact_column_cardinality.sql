-- The true counts that the cardinality sketches estimate.
-- uses: line_cells
SELECT file_id, column_name,
       count(*) FILTER (cell_text NOT IN ('', '.')) AS filled_cells,
       count(DISTINCT cell_text) FILTER (cell_text NOT IN ('', '.')) AS distinct_texts
FROM line_cells
GROUP BY ALL
