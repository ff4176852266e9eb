-- The data lines of the usable files, with their keys and county codes.
-- uses: split_lines, named_columns
SELECT *, CASE WHEN length(fips_st_cnty) <= 5 THEN lpad(fips_st_cnty, 5, '0') END AS county_fips_code
FROM (
    SELECT file_id, release_year, category, line_id, line_text, texts, width,
           CASE WHEN regexp_full_match(texts[cell_position], '0+') THEN '0'
                WHEN regexp_full_match(texts[cell_position], '[0-9]+')
                THEN ltrim(texts[cell_position], '0')
                ELSE nullif(texts[cell_position], '') END AS fips_st_cnty
    FROM split_lines JOIN named_columns USING (file_id)
    WHERE line_id IS NOT NULL AND column_name = 'fips_st_cnty'
)
