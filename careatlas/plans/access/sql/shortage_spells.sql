-- uses: county_figures
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY release_year) AS n FROM county_figures
), starts AS (
    SELECT *, lag(n) OVER (PARTITION BY county_fips_code ORDER BY n) IS DISTINCT FROM n - 1 AS is_first
    FROM numbered WHERE density < 10
), spells AS (
    SELECT *, max(release_year) FILTER (is_first) OVER (PARTITION BY county_fips_code ORDER BY n)
        AS first_release
    FROM starts
)
SELECT county_fips_code, first_release, max(release_year) AS last_release,
       count(*)::INT AS release_count, min(density) AS lowest_density,
       last_release = (SELECT max(release_year) FROM county_figures) AS ongoing
FROM spells
GROUP BY county_fips_code, first_release
