-- uses: raw_rows, county_dimension
WITH matched AS (
    SELECT release_year, fips_st_cnty, lpad(fips_st_cnty, 5, '0') AS code, county_fips_code, listed_rows
    FROM raw_rows LEFT JOIN county_dimension ON county_fips_code = lpad(fips_st_cnty, 5, '0')
)
SELECT release_year,
       CASE WHEN fips_st_cnty IS NULL THEN 'null_key'
            WHEN listed_rows IS NULL THEN 'unmatched'
            WHEN length(fips_st_cnty) > 5 THEN 'cut_match'
            WHEN listed_rows > 1 THEN 'several_matches' ELSE 'matched' END AS outcome,
       count(*) AS raw_rows, count(DISTINCT code) AS county_codes,
       sum(coalesce(listed_rows, 1))::BIGINT AS fact_rows
FROM matched GROUP BY ALL
UNION ALL
SELECT release_year, 'absent', 0,
       (SELECT count(*) FROM county_dimension) - count(DISTINCT county_fips_code) AS absent_codes, 0
FROM matched GROUP BY release_year HAVING absent_codes > 0
