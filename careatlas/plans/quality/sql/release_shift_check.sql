-- uses: panel_values, release_steps
WITH figures AS (
    SELECT from_release, to_release, measure_name, a.figure AS earlier, b.figure AS later,
           a.figure > 0 AND b.figure > 0 AS counts
    FROM (FROM release_steps JOIN panel_values ON release_year = from_release) AS a
    FULL JOIN (FROM release_steps JOIN panel_values ON release_year = to_release) AS b
        USING (from_release, to_release, county_fips_code, measure_name)
    WHERE measure_name NOT IN ('providers', 'density')
)
SELECT from_release, to_release, measure_name,
       count(earlier) AS reported_before, count(later) AS reported_after,
       count(*) FILTER (counts) AS compared,
       count(*) FILTER (counts AND earlier = later) AS unchanged,
       count(*) FILTER (counts AND (later >= 5 * earlier OR earlier >= 5 * later)) AS jumped,
       sum(later) FILTER (counts) / sum(earlier) FILTER (counts) AS total_ratio,
       CASE WHEN reported_after < reported_before / 2 THEN 'lost'
            WHEN compared < 10 THEN 'unknown'
            WHEN jumped > compared / 2 THEN 'rescaled'
            WHEN unchanged = compared THEN 'frozen'
            ELSE 'plausible' END AS verdict
FROM figures
GROUP BY from_release, to_release, measure_name
