-- Each border once in either direction.
SELECT county_fips_code AS here, neighbor_fips_code AS there FROM county_borders WHERE here <> there
UNION
SELECT neighbor_fips_code AS here, county_fips_code AS there FROM county_borders WHERE here <> there
