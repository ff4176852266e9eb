-- uses: dated_numbers
SELECT county_fips_code, category, base_name, data_year,
       last(cell_value ORDER BY release_year, line_id) AS measure_value,
       max(release_year) AS source_release,
       count(DISTINCT release_year)::INT AS release_count
FROM dated_numbers
GROUP BY ALL
