-- uses: raw_measures, data_lines, measure_cells, measure_names
WITH stored AS (
    SELECT release_year, lpad(fips_st_cnty, 5, '0') AS county_fips_code, measure_name,
           max(figure) AS old_value
    FROM raw_measures
    UNPIVOT (figure FOR measure_name IN (COLUMNS(* EXCLUDE (fips_st_cnty, release_year))))
    WHERE isfinite(figure) AND length(fips_st_cnty) BETWEEN 1 AND 5
    GROUP BY ALL
), delivered AS (
    SELECT release_year, county_fips_code, measure_name, max(cell_value) AS new_value
    FROM measure_cells WHERE county_fips_code IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT release_year, unnest((SELECT list(measure_name) FROM measure_names)) AS measure_name
    FROM (SELECT release_year FROM raw_measures INTERSECT SELECT release_year FROM data_lines)
)
SELECT release_year, measure_name,
       count(*) FILTER (old_value = new_value) AS unchanged,
       count(*) FILTER (old_value <> new_value) AS changed,
       count(*) FILTER (old_value IS NULL AND new_value IS NOT NULL) AS only_new,
       count(*) FILTER (old_value IS NOT NULL AND new_value IS NULL) AS only_old,
       max(abs(new_value - old_value)) AS largest_change
FROM compared
LEFT JOIN (FROM stored FULL JOIN delivered USING (release_year, county_fips_code, measure_name))
    USING (release_year, measure_name)
GROUP BY ALL
