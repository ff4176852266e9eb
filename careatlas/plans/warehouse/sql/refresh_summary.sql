-- uses: file_intake_report, header_resolution, landed_rows
WITH releases AS (
    SELECT release_year,
           count(*) FILTER (status = 'usable')::INT AS files_used,
           count(*) FILTER (status <> 'usable')::INT AS files_skipped
    FROM file_intake_report GROUP BY release_year
), row_counts AS (
    SELECT release_year, count(*) AS n FROM landed_rows GROUP BY release_year
), column_counts AS (
    SELECT release_year, count(DISTINCT wanted_column) + 1 AS n
    FROM header_resolution JOIN file_intake_report USING (file_id, release_year)
    WHERE status = 'usable' AND cell_position IS NOT NULL
    GROUP BY release_year
)
SELECT release_year, if(files_used > 0, 'loaded', 'skipped') AS status, files_used, files_skipped,
       coalesce(r.n, 0) AS row_count, coalesce(c.n, 0)::INT AS column_count
FROM releases
LEFT JOIN row_counts AS r USING (release_year)
LEFT JOIN column_counts AS c USING (release_year)
