-- uses: data_lines, line_cells, named_columns
WITH pairs AS (
    SELECT category, release_year, file_id AS new_file,
           lag(file_id) OVER (PARTITION BY category ORDER BY release_year) AS old_file
    FROM (SELECT DISTINCT category, release_year, file_id FROM data_lines)
), last_cells AS (
    SELECT file_id, fips_st_cnty, column_name, data_year, cell_text
    FROM line_cells
    WHERE line_id IN (SELECT max(line_id) FROM data_lines GROUP BY file_id, fips_st_cnty)
      AND cell_text NOT IN ('', '.')
), dropped AS (
    SELECT p.*, c.* FROM pairs AS p JOIN last_cells AS c ON c.file_id = old_file
    ANTI JOIN named_columns AS h ON h.file_id = new_file AND h.column_name = c.column_name
), added AS (
    SELECT p.*, c.* FROM pairs AS p JOIN last_cells AS c ON c.file_id = new_file
    ANTI JOIN named_columns AS h ON h.file_id = old_file AND h.column_name = c.column_name
)
SELECT category, release_year, o.column_name AS old_name, n.column_name AS new_name,
       count(*) AS compared, count(*) FILTER (o.cell_text = n.cell_text) AS agreeing
FROM dropped AS o JOIN added AS n USING (category, release_year, fips_st_cnty)
WHERE o.data_year IS NOT DISTINCT FROM n.data_year AND NOT (o.cell_text = '0' AND n.cell_text = '0')
GROUP BY ALL
HAVING compared >= 10 AND 10 * agreeing >= 7 * compared
