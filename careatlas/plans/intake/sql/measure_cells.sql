-- The cells of the resolved columns.
-- uses: line_cells, resolved_columns
SELECT c.*, measure_name
FROM line_cells AS c JOIN resolved_columns USING (file_id, column_name)
