-- One row per data line and header name, with the cell's trimmed text and its number.
-- uses: data_lines, named_columns
SELECT *,
       CASE WHEN regexp_full_match(cell_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(cell_text AS DOUBLE))
            THEN try_cast(cell_text AS DOUBLE) END AS cell_value
FROM (
    SELECT file_id, release_year, category, year_suffixes, line_id, fips_st_cnty, county_fips_code,
           column_name, base_name, data_year, coalesce(texts[cell_position], '') AS cell_text
    FROM data_lines JOIN named_columns USING (file_id, release_year, category)
)
