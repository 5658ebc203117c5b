-- Rent summary by load date, FSA and property group.
-- depends: enriched
SELECT full_date, year, month, quarter, postal_fsa, property_group,
       count(*) AS listing_count,
       avg(rent_representative) AS avg_rent, min(rent_representative) AS min_rent,
       max(rent_representative) AS max_rent, avg(beds_avg) AS avg_beds, avg(bath_avg) AS avg_baths,
       avg(size_avg) AS avg_size, avg(rent_per_bed) AS avg_rent_per_bed,
       avg(rent_per_sqft) AS avg_rent_per_sqft,
       count(size_avg) AS listings_with_size, count(rent_per_sqft) AS listings_with_rent_per_sqft,
       count(*) FILTER (WHERE rent_bound_type = 'range') AS range_rent_count,
       count(*) FILTER (WHERE rent_bound_type = 'upper_bound_only') AS upper_bound_only_count
FROM enriched
WHERE rent_representative IS NOT NULL
GROUP BY full_date, year, month, quarter, postal_fsa, property_group
ORDER BY full_date NULLS LAST, postal_fsa NULLS LAST, property_group NULLS LAST
