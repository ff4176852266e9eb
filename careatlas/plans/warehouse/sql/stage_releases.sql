-- uses: raw_measures
SELECT fips_st_cnty,
       try_cast(COLUMNS(* EXCLUDE (fips_st_cnty, release_year))::VARCHAR AS DECIMAL(26, 9))::DOUBLE,
       release_year
FROM raw_measures
