-- Fact rows whose key is NULL or has no dimension row, per constraint.
-- depends: dim_listing, dim_location, dim_property, dim_date, fact_snapshot
SELECT 'fact_listing_fk' AS constraint_name, count(*) AS missing_rows FROM fact_snapshot f
    WHERE NOT EXISTS (SELECT 1 FROM dim_listing d WHERE d.listing_key = f.listing_key)
UNION ALL SELECT 'fact_location_fk', count(*) FROM fact_snapshot f
    WHERE NOT EXISTS (SELECT 1 FROM dim_location d WHERE d.location_key = f.location_key)
UNION ALL SELECT 'fact_property_fk', count(*) FROM fact_snapshot f
    WHERE NOT EXISTS (SELECT 1 FROM dim_property d WHERE d.property_key = f.property_key)
UNION ALL SELECT 'fact_date_fk', count(*) FROM fact_snapshot f
    WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
