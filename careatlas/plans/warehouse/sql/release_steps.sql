-- Each release of the panel with the next.
-- uses: county_figures
SELECT release_year AS from_release, lead(release_year) OVER (ORDER BY release_year) AS to_release
FROM (SELECT DISTINCT release_year FROM county_figures)
QUALIFY to_release IS NOT NULL
