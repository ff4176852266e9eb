-- uses: dated_numbers
WITH published AS (
    SELECT county_fips_code, category, base_name, data_year, release_year,
           last(cell_value ORDER BY line_id) AS figure
    FROM dated_numbers GROUP BY ALL
), changes AS (
    SELECT *, figure - lag(figure) OVER (
        PARTITION BY county_fips_code, category, base_name, data_year ORDER BY release_year) AS change
    FROM published
)
SELECT category, base_name, data_year, release_year, count(*) AS compared,
       count(*) FILTER (change > 0) AS raised, count(*) FILTER (change < 0) AS lowered,
       max(abs(change)) AS largest_change
FROM changes
WHERE change IS NOT NULL
GROUP BY ALL
