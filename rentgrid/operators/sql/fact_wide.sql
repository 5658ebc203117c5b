-- Valid staged rows joined to the four dimensions, with unit rents.
-- depends: property_group, dim_listing, dim_location, dim_property, dim_date
SELECT l.listing_key, loc.location_key, p.property_key, d.date_key,
       s.rent_min_clean AS rent_min, s.rent_max_clean AS rent_max, s.rent_avg AS rent_representative,
       s.rent_bound_type, s.beds_avg, s.bath_avg, s.size_avg,
       CASE WHEN s.beds_avg > 0 THEN s.rent_avg / s.beds_avg END AS rent_per_bed,
       CASE WHEN s.size_avg > 0 THEN s.rent_avg / s.size_avg END AS rent_per_sqft,
       s.images_count, s.loaded_at,
       l.listing_id, l.listing_name, loc.street, loc.postal_code, loc.postal_fsa, loc.longitude, loc.latitude,
       p.property_type, p.property_group, p.is_auxiliary_listing,
       d.full_date, d.year, d.month, d.quarter
FROM property_group s
JOIN dim_listing l ON l.listing_id = s.listing_id
JOIN dim_location loc ON loc.street IS NOT DISTINCT FROM s.street
     AND loc.postal_code IS NOT DISTINCT FROM s.postal_code
     AND loc.longitude IS NOT DISTINCT FROM s.longitude
     AND loc.latitude IS NOT DISTINCT FROM s.latitude
JOIN dim_property p ON p.property_type = s.type_key AND p.property_group = s.group_of_type
JOIN dim_date d ON d.full_date = CAST(s.loaded_at AS DATE)
WHERE s.has_rent AND NOT s.invalid_rent_range AND NOT s.invalid_beds_range
  AND NOT s.invalid_bath_range AND NOT s.invalid_size_range
