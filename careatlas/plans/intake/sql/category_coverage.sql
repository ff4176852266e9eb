-- uses: data_lines
SELECT release_year, in_hp, in_hf, in_pop, count(*) AS key_count, sum(merged)::BIGINT AS merged_rows
FROM (
    SELECT release_year, fips_st_cnty, product(line_count) AS merged,
           bool_or(category = 'hp') AS in_hp,
           bool_or(category = 'hf') AS in_hf,
           bool_or(category = 'pop') AS in_pop
    FROM (
        SELECT release_year, fips_st_cnty, category, count(*) AS line_count
        FROM data_lines GROUP BY ALL
    )
    GROUP BY ALL
)
GROUP BY ALL
