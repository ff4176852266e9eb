-- All rows of the raw tables.
FROM raw_2022_2023 UNION ALL BY NAME FROM raw_2023_2024 UNION ALL BY NAME FROM raw_2024_2025
