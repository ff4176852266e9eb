SELECT c.county_fips_code, county_name, c.state_fips_code,
       (SELECT min(area_name) FROM fips_codes_all AS a
        WHERE summary_level = '040' AND a.state_fips_code = c.state_fips_code) AS state_name,
       listed_rows,
       (SELECT count(DISTINCT area_name) FROM fips_codes_all AS a
        WHERE summary_level = '061' AND a.county_fips_code = c.county_fips_code) AS subdivisions
FROM (
    SELECT county_fips_code, min(area_name) AS county_name, min(state_fips_code) AS state_fips_code,
           count(*) AS listed_rows
    FROM fips_codes_all
    WHERE summary_level = '050' AND county_fips_code IS NOT NULL
    GROUP BY county_fips_code
) AS c
