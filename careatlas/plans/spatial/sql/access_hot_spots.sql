-- uses: county_figures, neighbor_pairs
WITH scored AS (
    SELECT county_fips_code, release_year,
           if(min(density) OVER peers = max(density) OVER peers, 0,
              (density - avg(density) OVER peers) / stddev_pop(density) OVER peers) AS own_score
    FROM county_figures
    WHERE density IS NOT NULL
    WINDOW peers AS (PARTITION BY release_year)
), around AS (
    SELECT here AS county_fips_code, release_year, count(*) AS n, avg(own_score) AS neighbor_score
    FROM neighbor_pairs JOIN scored ON there = scored.county_fips_code
    GROUP BY here, release_year
)
SELECT county_fips_code, release_year, own_score, coalesce(n, 0) AS neighbor_count, neighbor_score,
       own_score * neighbor_score AS local_moran,
       CASE WHEN n IS NULL THEN 'isolated'
            ELSE if(own_score < 0, 'low_', 'high_') || if(neighbor_score < 0, 'low', 'high')
       END AS quadrant
FROM scored LEFT JOIN around USING (county_fips_code, release_year)
