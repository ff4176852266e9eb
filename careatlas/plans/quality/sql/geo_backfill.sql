-- uses: raw_rows, county_dimension
WITH coded AS (
    SELECT *, CASE WHEN length(fips_st_cnty) BETWEEN 1 AND 5 THEN lpad(fips_st_cnty, 5, '0') END
        AS county_fips_code
    FROM raw_rows
), newest AS (
    SELECT county_fips_code,
           any_value(st_name ORDER BY release_year DESC, st_name) AS state,
           any_value(st_name_abbrev ORDER BY release_year DESC, st_name_abbrev) AS abbreviation,
           any_value(cnty_name ORDER BY release_year DESC, cnty_name) AS county
    FROM coded GROUP BY county_fips_code
), filled AS (
    SELECT fips_st_cnty, release_year, [st_name, st_name_abbrev, cnty_name] AS own,
           [coalesce(st_name, state, state_name), coalesce(st_name_abbrev, abbreviation),
            coalesce(cnty_name, county, county_name)] AS best
    FROM coded
    LEFT JOIN newest USING (county_fips_code)
    LEFT JOIN county_dimension USING (county_fips_code)
)
SELECT fips_st_cnty, release_year, best[1] AS st_name, best[2] AS st_name_abbrev,
       best[3] AS cnty_name, (list_count(best) - list_count(own))::INT AS filled_columns
FROM filled
