-- Summary input computed from staging alone, without the star schema.
-- depends: property_group
SELECT CAST(loaded_at AS DATE) AS full_date,
       CAST(year(loaded_at) AS INTEGER) AS year, CAST(month(loaded_at) AS INTEGER) AS month,
       CAST(quarter(loaded_at) AS INTEGER) AS quarter,
       CASE WHEN length(postal_code) >= 3 THEN substr(postal_code, 1, 3) END AS postal_fsa,
       group_of_type AS property_group, rent_avg AS rent_representative, rent_bound_type,
       beds_avg, bath_avg, size_avg,
       CASE WHEN beds_avg > 0 THEN rent_avg / beds_avg END AS rent_per_bed,
       CASE WHEN size_avg > 0 THEN rent_avg / size_avg END AS rent_per_sqft
FROM property_group
WHERE has_rent AND NOT invalid_rent_range AND NOT invalid_beds_range AND NOT invalid_bath_range
  AND NOT invalid_size_range AND loaded_at IS NOT NULL
  AND NOT (street IS NULL AND postal_code IS NULL AND longitude IS NULL AND latitude IS NULL)
