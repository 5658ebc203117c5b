-- The fact's own columns.
-- depends: fact
SELECT snapshot_key, listing_key, location_key, property_key, date_key, rent_min, rent_max,
       rent_representative, rent_bound_type, beds_avg, bath_avg, size_avg, rent_per_bed,
       rent_per_sqft, images_count, loaded_at
FROM fact
