-- uses: county_figures, release_steps
WITH banded AS (
    SELECT county_fips_code, release_year,
           CASE WHEN density >= 20 THEN 'high' WHEN density >= 10 THEN 'middle'
                WHEN density > 0 THEN 'low' WHEN density = 0 THEN 'none' ELSE 'unknown' END AS band
    FROM county_figures
), moves AS (
    SELECT from_release, to_release, coalesce(a.band, 'absent') AS from_band,
           coalesce(b.band, 'absent') AS to_band, count(*) AS counties
    FROM (FROM release_steps JOIN banded ON release_year = from_release) AS a
    FULL JOIN (FROM release_steps JOIN banded ON release_year = to_release) AS b
        USING (from_release, to_release, county_fips_code)
    GROUP BY ALL
)
SELECT *, counties / sum(counties) OVER (PARTITION BY from_release, from_band) AS band_share
FROM moves
