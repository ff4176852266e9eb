-- uses: named_columns
WITH pairs AS (
    SELECT category, release_year, file_id AS new_file,
           lag(release_year) OVER in_order AS previous_release, lag(file_id) OVER in_order AS old_file
    FROM release_files WHERE header_line IS NOT NULL
    WINDOW in_order AS (PARTITION BY category ORDER BY release_year)
    QUALIFY old_file IS NOT NULL
), variables AS (
    SELECT file_id, coalesce(base_name, column_name) AS variable_name, max(data_year) AS last_year
    FROM named_columns WHERE column_name <> '' GROUP BY ALL
)
SELECT category, release_year, previous_release, variable_name,
       CASE WHEN o.file_id IS NULL THEN 'added'
            WHEN n.file_id IS NULL THEN 'dropped'
            WHEN n.last_year <= o.last_year THEN 'stale' END AS change_kind,
       o.last_year AS old_year, n.last_year AS new_year
FROM (SELECT * FROM pairs JOIN variables ON file_id = old_file) AS o
FULL JOIN (SELECT * FROM pairs JOIN variables ON file_id = new_file) AS n
    USING (category, release_year, previous_release, variable_name)
WHERE change_kind IS NOT NULL
