-- uses: data_lines, line_cells
WITH chosen AS (
    SELECT line_id, variable_name, cell_value
    FROM line_cells
    JOIN (VALUES
        ('pediatricians', 'hp', 'md_child_offc', 1),
        ('pharmacies', 'hf', 'pharm_priv', 1), ('pharmacies', 'hf', 'drug_stores_priv', 2),
        ('births', 'pop', 'births_cnt', 1), ('births', 'pop', 'live_births_tot', 2),
        ('deaths', 'pop', 'deaths_cnt', 1), ('deaths', 'pop', 'all_deaths_tot', 2)
    ) AS v (variable_name, category, base_name, name_rank) USING (category, base_name)
    WHERE list_contains(year_suffixes, column_name[-2:])
    QUALIFY row_number() OVER (PARTITION BY line_id, variable_name
        ORDER BY list_position(year_suffixes, column_name[-2:]), name_rank) = 1
), extracted AS (
    SELECT line_id, category, {'label': release_year, 'county': fips_st_cnty} AS row_key,
           max(cell_value) FILTER (variable_name = 'births') AS births,
           max(cell_value) FILTER (variable_name = 'deaths') AS deaths,
           max(cell_value) FILTER (variable_name = 'pediatricians') AS pediatricians,
           max(cell_value) FILTER (variable_name = 'pharmacies') AS pharmacies
    FROM data_lines LEFT JOIN chosen USING (line_id)
    GROUP BY ALL
)
SELECT k.row_key.county AS fips_st_cnty, pop.births, pop.deaths, hp.pediatricians, hf.pharmacies,
       k.row_key.label AS release_year
FROM (SELECT DISTINCT row_key FROM extracted) AS k
LEFT JOIN extracted AS hp ON hp.category = 'hp' AND hp.row_key IS NOT DISTINCT FROM k.row_key
LEFT JOIN extracted AS hf ON hf.category = 'hf' AND hf.row_key IS NOT DISTINCT FROM k.row_key
LEFT JOIN extracted AS pop ON pop.category = 'pop' AND pop.row_key IS NOT DISTINCT FROM k.row_key
