-- uses: data_lines, measure_cells
SELECT line_id, file_id, fips_st_cnty,
       concat_ws(',',
           CASE WHEN NOT regexp_full_match(fips_st_cnty, '[0-9A-Z]{1,5}') THEN 'bad_key' END,
           CASE WHEN len(texts) > width THEN 'long_line' END,
           CASE WHEN fips_st_cnty IS NULL THEN 'missing_key' END,
           CASE WHEN count(fips_st_cnty) OVER (PARTITION BY file_id, fips_st_cnty ORDER BY line_id) > 1
                THEN 'repeated_key' END,
           CASE WHEN len(texts) < width THEN 'short_line' END,
           CASE WHEN line_id IN (SELECT line_id FROM measure_cells
                                 WHERE cell_value IS NULL AND cell_text NOT IN ('', '.'))
                THEN 'unreadable_number' END) AS reasons,
       line_text
FROM data_lines
QUALIFY reasons <> ''
