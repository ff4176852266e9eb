-- uses: panel_values, current_figures
SELECT release_year, measure_name, count(*) AS revised_figures,
       count(*) FILTER (new_value > figure) AS raised,
       count(*) FILTER (new_value < figure) AS lowered,
       count(*) FILTER (new_value IS NOT DISTINCT FROM figure) AS confirmed,
       count(figure) FILTER (new_value IS NULL) AS withdrawn,
       count(new_value) FILTER (figure IS NULL) AS supplied,
       100 * sum(new_value - figure) / nullif(sum(figure + 0 * new_value), 0) AS net_change_pct,
       100 * sum(abs(new_value - figure)) / nullif(sum(figure + 0 * new_value), 0)
           AS gross_change_pct
FROM current_figures JOIN panel_values USING (county_fips_code, release_year, measure_name)
GROUP BY release_year, measure_name
