-- uses: county_panel
WITH counties AS (
    SELECT county_fips_code, release_year, state_fips_code, population,
           primary_care_mds + primary_care_dos AS physicians,
           coalesce(pct_below_poverty >= 20, false) AS high_need,
           if(physicians = 0, 'infinity'::DOUBLE, population / physicians) AS ratio
    FROM county_panel WHERE population > 0
), short_roads AS (
    SELECT county_fips_code AS a, neighbor_fips_code AS b
    FROM county_borders WHERE a <> b AND road_km BETWEEN 1 AND 40
), relief AS (
    SELECT a AS county_fips_code, release_year, count(*) AS neighbors
    FROM (SELECT a, b FROM short_roads UNION SELECT b, a FROM short_roads)
    JOIN counties ON county_fips_code = b
    WHERE ratio <= 2000
    GROUP BY a, release_year
)
SELECT * EXCLUDE (ratio, neighbors),
       CASE WHEN physicians = 0 THEN 1
            WHEN ratio >= 5000 THEN if(high_need, 1, 2)
            WHEN ratio >= 4000 THEN if(high_need, 2, 3)
            WHEN ratio >= 3500 THEN if(high_need, 3, 4)
            ELSE 4 END AS degree,
       floor(population / if(high_need, 3000, 3500) - physicians)::BIGINT + 1 AS physicians_needed,
       coalesce(neighbors, 0) AS relieving_neighbors, relieving_neighbors = 0 AS eligible
FROM counties LEFT JOIN relief USING (county_fips_code, release_year)
WHERE ratio >= if(high_need, 3000, 3500)
