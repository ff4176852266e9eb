SELECT lpad(fips_st_cnty, 5, '0') AS county_fips_code, count(*) AS delivery_estimate
FROM measure_revisions
WHERE length(fips_st_cnty) BETWEEN 1 AND 5
GROUP BY ALL
ORDER BY delivery_estimate DESC, county_fips_code
LIMIT 20
