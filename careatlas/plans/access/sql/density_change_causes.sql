-- p and w are providers and population; 0 and 1 are the earlier and the later release.
-- uses: county_panel, release_steps
WITH inhabited AS (
    SELECT county_fips_code, release_year, state_fips_code, providers AS p, population AS w,
           primary_care_mds + primary_care_dos + nurse_practitioners + physician_assistants
               IS NOT NULL AS complete
    FROM county_panel WHERE population > 0
), areas AS (
    SELECT from_release, to_release, state_fips_code,
           if(grouping(state_fips_code) = 1, 'nation', 'state') AS area_level,
           count(*) FILTER (a.complete AND b.complete) AS compared,
           1e4 * sum(a.p) / sum(a.w) AS per_10k_before, 1e4 * sum(b.p) / sum(b.w) AS per_10k_after,
           sum(a.p) FILTER (a.complete AND b.complete) AS p0,
           sum(b.p) FILTER (a.complete AND b.complete) AS p1,
           sum(a.w) FILTER (a.complete AND b.complete) AS w0,
           sum(b.w) FILTER (a.complete AND b.complete) AS w1
    FROM (
        SELECT from_release, to_release, a, b,
               coalesce(a.state_fips_code, b.state_fips_code) AS state_fips_code
        FROM (FROM release_steps JOIN inhabited ON release_year = from_release) AS a
        FULL JOIN (FROM release_steps JOIN inhabited ON release_year = to_release) AS b
            USING (from_release, to_release, county_fips_code)
    )
    GROUP BY from_release, to_release, ROLLUP (state_fips_code)
)
SELECT from_release, to_release, area_level, state_fips_code, compared,
       per_10k_before, per_10k_after,
       coalesce(1e4 * (p1 - p0) * (1 / w0 + 1 / w1) / 2, 0) AS supply_effect,
       coalesce(1e4 * (1 / w1 - 1 / w0) * (p0 + p1) / 2, 0) AS population_effect,
       per_10k_after - per_10k_before - supply_effect - population_effect AS reporting_effect
FROM areas
