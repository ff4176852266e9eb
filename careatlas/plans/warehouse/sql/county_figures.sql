-- The panel without names and states. The density is worked out in whole billionths.
-- uses: raw_measures
WITH greatest_values AS (
    SELECT lpad(fips_st_cnty, 5, '0') AS county_fips_code, release_year,
           list_max(list_filter(list(COLUMNS(* EXCLUDE (fips_st_cnty, release_year))::DOUBLE),
                                lambda v: v >= 0 AND v < 1e17))
    FROM raw_measures
    WHERE length(fips_st_cnty) BETWEEN 1 AND 5
    GROUP BY 1, 2
)
SELECT * EXCLUDE (t, p),
       CASE WHEN p > 0 THEN (((t * 2000000000 + p) // (2 * p) + 500) // 1000) / 100 END AS density
FROM (
    SELECT *,
           list_sum([0, primary_care_mds, primary_care_dos, nurse_practitioners, physician_assistants])
               AS providers,
           (providers::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS t,
           (population::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS p
    FROM greatest_values
)
