-- uses: data_lines, measure_cells
WITH conflicts AS (
    SELECT DISTINCT file_id, fips_st_cnty, true AS conflicting
    FROM (SELECT DISTINCT file_id, fips_st_cnty, measure_name, cell_value FROM measure_cells)
    GROUP BY file_id, fips_st_cnty, measure_name HAVING count(*) > 1
)
SELECT file_id,
       count(*) AS data_lines,
       count(*) FILTER (fips_st_cnty IS NULL) AS null_key_lines,
       count(*) FILTER (length(fips_st_cnty) > 5) AS long_key_lines,
       count(DISTINCT fips_st_cnty) AS distinct_keys,
       count(DISTINCT fips_st_cnty) FILTER (key_lines > 1) AS repeated_keys,
       count(DISTINCT fips_st_cnty) FILTER (conflicting) AS conflicting_keys,
       max(key_lines) AS max_lines_per_key
FROM (
    SELECT file_id, fips_st_cnty,
           count(fips_st_cnty) OVER (PARTITION BY file_id, fips_st_cnty) AS key_lines
    FROM data_lines
)
LEFT JOIN conflicts USING (file_id, fips_st_cnty)
GROUP BY file_id
