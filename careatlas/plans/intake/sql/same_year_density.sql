-- uses: dated_numbers, measure_names
SELECT county_fips_code, data_year,
       sum(figure) FILTER (measure_name <> 'population') AS providers,
       sum(figure) FILTER (measure_name = 'population') AS population,
       10000 * providers / population AS providers_per_10k
FROM (
    SELECT county_fips_code, data_year, measure_name,
           last(cell_value ORDER BY release_year, line_id) AS figure
    FROM dated_numbers JOIN measure_names USING (category, base_name)
    WHERE cell_value >= 0 AND measure_name IN (
        'primary_care_mds', 'primary_care_dos', 'nurse_practitioners', 'physician_assistants',
        'population')
    GROUP BY ALL
)
GROUP BY county_fips_code, data_year
HAVING count(*) = 5 AND population > 0
