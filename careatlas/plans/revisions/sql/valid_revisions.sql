-- Each valid revision once.
-- uses: measure_names
SELECT DISTINCT revision_id, lpad(fips_st_cnty, 5, '0') AS county_fips_code, release_year,
       measure_name, category, new_value, revised_at, received_at
FROM measure_revisions JOIN measure_names USING (measure_name)
WHERE length(fips_st_cnty) BETWEEN 1 AND 5 AND release_year IS NOT NULL
  AND (new_value IS NULL OR (isfinite(new_value) AND new_value >= 0 AND new_value < 1e17))
